-- uses: folded_stock, folded_styles
WITH hidden AS (
    SELECT code, folded_description AS description, sum(qoh)::BIGINT AS units
    FROM folded_stock
    WHERE NOT described AND folded_description IS NOT NULL
    GROUP BY ALL
    HAVING units > 0
)
SELECT code AS style, h.description, units, style_id, folded_description AS master_description,
    -- The built-in distance counts bytes, so each distinct character of the pair first gets one byte.
    levenshtein(translate(h.description, alphabet, bytes), translate(folded_description, alphabet, bytes))::INT
        AS edit_distance
FROM hidden h
JOIN folded_styles s USING (code),
LATERAL (SELECT array_to_string(list_distinct(string_split(h.description || folded_description, '')), '') AS alphabet),
LATERAL (SELECT array_to_string([chr(i::INT) FOR i IN generate_series(1, length(alphabet))], '') AS bytes)
WHERE active AND folded_description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, h.description ORDER BY edit_distance, style_id) = 1
