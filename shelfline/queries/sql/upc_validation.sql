WITH codes AS (
    SELECT DISTINCT sku_id, coalesce(rtrim(lookup, ' '), '') AS code FROM sku_lookups WHERE typ = 1
),
summed AS (
    SELECT *,
        list_sum([try_cast(code[-i] AS INT) * if(i % 2 = 1, 1, 3) FOR i IN generate_series(1, length(code))]) AS total,
        total % 10 = 0 AS checks
    FROM codes
)
SELECT sku_id, code,
    CASE
        WHEN code = '' THEN 'blank'
        WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_numeric'
        WHEN regexp_full_match(code, '0+') THEN 'placeholder'
        WHEN length(code) = 11 AND checks THEN 'lost_zero'
        WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'bad_length'
        WHEN NOT checks THEN 'bad_check_digit'
        ELSE 'valid'
    END AS status,
    CASE status WHEN 'valid' THEN code WHEN 'lost_zero' THEN '0' || code END AS usable_code
FROM summed
