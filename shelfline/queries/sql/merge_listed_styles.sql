-- uses: listed_codes, sheet_runs
WITH listed AS (SELECT DISTINCT code AS styleid, true AS is_listed FROM listed_codes WHERE filled),
exported AS (
    SELECT upper(rtrim(product, ' ')) AS styleid, min(saved_at) AS first_exported_at
    FROM sheet_runs
    WHERE is_header AND fatal_row IS NULL AND trimmed_product <> ''
    GROUP BY ALL
)
SELECT styleid,
    CASE WHEN first_exported_at IS NULL THEN 'untouched' WHEN is_listed THEN 'matched' ELSE 'inserted' END AS action,
    first_exported_at
FROM listed FULL JOIN exported USING (styleid)
