-- uses: storefront_barcodes, folded_tickets
WITH sightings AS (
    SELECT barcode, sku_id, CASE WHEN store_id <> 1 THEN 3 WHEN active THEN 1 ELSE 2 END AS rank FROM folded_tickets
    UNION ALL
    SELECT upper(rtrim(lookup, ' ')), sku_id, 4 FROM sku_lookups
),
best AS (FROM sightings QUALIFY rank = min(rank) OVER (PARTITION BY barcode))
SELECT barcode,
    coalesce(['resolved', 'no_active_style', 'other_stores_only', 'alternate_code'][min(rank)], 'unknown') AS outcome,
    count(DISTINCT sku_id) AS skus, min(sku_id) AS sku_id
FROM (SELECT DISTINCT barcode FROM storefront_barcodes) LEFT JOIN best USING (barcode)
GROUP BY barcode
