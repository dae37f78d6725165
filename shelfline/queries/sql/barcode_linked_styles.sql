WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT style_id, ltrim(upper(rtrim(lookup, ' ')), '0') AS code
    FROM (
        SELECT style_id, lookup FROM tickets
        UNION
        SELECT style_id, u.lookup FROM tickets JOIN sku_lookups u USING (sku_id) WHERE u.typ = 1
    )
    WHERE style_id IS NOT NULL AND code <> ''
),
links AS MATERIALIZED (SELECT DISTINCT a.style_id, b.style_id AS linked_id FROM held a JOIN held b USING (code)),
reached AS (
    SELECT DISTINCT style_id, style_id AS origin FROM tickets WHERE style_id IS NOT NULL
    UNION
    SELECT linked_id, origin FROM reached JOIN links USING (style_id) WHERE origin < linked_id
)
SELECT style_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY style_id
