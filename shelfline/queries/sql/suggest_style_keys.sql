-- uses: requested_codes, folded_styles
WITH unknown_keys AS (FROM requested_codes EXCEPT SELECT code FROM folded_styles),
codes AS (SELECT DISTINCT code FROM folded_styles WHERE active AND regexp_matches(style, '[^\s\v\x{85}\pZ]')),
near AS (
    SELECT k.code AS style_key, c.code AS candidate
    FROM unknown_keys k JOIN codes c ON levenshtein(k.code, c.code) <= 4
    -- The built-in distance counts bytes, up to four per character, so the edit itself is checked too.
    WHERE list_bool_or([
        k.code[:i] = c.code[:i]
            AND (k.code[i + 2:] IN (c.code[i + 1:], c.code[i + 2:]) OR k.code[i + 1:] = c.code[i + 2:])
        FOR i IN generate_series(0, length(k.code))
    ])
)
SELECT code AS style_key, count(candidate) AS candidates, min(candidate) AS suggestion
FROM unknown_keys LEFT JOIN near ON near.style_key = code
GROUP BY code
