-- uses: folded_tickets
WITH per_sku AS (
    SELECT coalesce(upper(rtrim(of6, ' ')), '') AS vendor, folded_brand AS brand, sku_id,
        count(*) FILTER (barcode <> '') AS barcodes
    FROM folded_tickets
    WHERE store_id = 1
    GROUP BY ALL
)
SELECT vendor, brand, count(*) AS skus, count(*) FILTER (barcodes = 0) AS without_barcode,
    count(*) FILTER (sku_id NOT IN (SELECT sku_id FROM sku_lookups WHERE typ = 1 AND rtrim(lookup, ' ') <> ''))
        AS without_upc,
    count(*) FILTER (sku_id IN (SELECT sku_id FROM sku_lookups WHERE typ = 1 GROUP BY sku_id HAVING count(*) > 1))
        AS doubled,
    1 - without_upc / skus AS upc_coverage
FROM per_sku
GROUP BY vendor, brand
