-- uses: folded_tickets, storefront_barcodes
SELECT barcode, count(DISTINCT sku_id) AS skus, coalesce(sum(qoh), 0)::BIGINT AS on_hand,
    greatest(on_hand, 0) AS current_stock
FROM (SELECT DISTINCT barcode, sku_id FROM folded_tickets WHERE store_id = 1 AND barcode IN (FROM storefront_barcodes))
LEFT JOIN sku_report USING (sku_id)
GROUP BY barcode
