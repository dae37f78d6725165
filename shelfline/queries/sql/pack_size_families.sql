-- uses: folded_styles
WITH packs AS (
    SELECT style_id, rtrim(part.name, ' ') AS family, part.unit, try_cast(part.amount AS DOUBLE) AS amount
    FROM (
        SELECT style_id,
            regexp_extract(folded_description, '(?s)^(.*) (\d+(?:\.\d+)?) ?(LB|OZ|CT)$', ['name', 'amount', 'unit'])
                AS part
        FROM folded_styles
        WHERE active
    )
    WHERE family <> ''
)
SELECT *, count(*) OVER pack AS members,
    first_value(style_id) OVER (pack ORDER BY amount DESC, style_id) AS lead_style_id
FROM packs
WINDOW pack AS (PARTITION BY family, unit)
QUALIFY count(DISTINCT amount) OVER pack > 1
