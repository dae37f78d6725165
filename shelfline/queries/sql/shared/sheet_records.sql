-- Staging records with '' for null cells, and the trimmed forms of their codes.
WITH filled AS (
    SELECT COLUMNS('^(source_file|row_num|saved_at)$'),
        coalesce(COLUMNS(lambda c: c NOT IN ('source_file', 'row_num', 'saved_at')), '')
    FROM staging_rows
)
SELECT *,
    regexp_replace(COLUMNS('^(product|name|upc|primary_barcode)$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
        AS "trimmed_\1"
FROM filled
