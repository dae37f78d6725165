SELECT ltrim(upper(rtrim(lookup, ' ')), '0') AS code, count(DISTINCT sku_id) AS skus,
    count(DISTINCT sku_id) FILTER (is_primary) AS as_primary, count(DISTINCT sku_id) FILTER (NOT is_primary) AS as_upc,
    min(sku_id) AS first_sku_id
FROM (
    SELECT lookup, sku_id, true AS is_primary FROM tickets
    UNION ALL
    SELECT lookup, sku_id, false FROM sku_lookups WHERE typ = 1
)
WHERE code <> ''
GROUP BY code
HAVING skus > 1
