-- The counts that approx_catalog_counts estimates.
-- uses: folded_tickets
SELECT store_id, folded_brand AS brand, count(*) AS ticket_rows, count(DISTINCT nullif(code, '')) AS styles,
    count(DISTINCT sku_id) AS skus, count(DISTINCT nullif(barcode, '')) AS barcodes
FROM folded_tickets
GROUP BY CUBE (store_id, folded_brand)
