-- uses: storefront_barcodes, folded_tickets, folded_styles
SELECT style, count(DISTINCT barcode) AS barcodes, count(*) AS arrivals
FROM storefront_barcodes
JOIN (
    SELECT DISTINCT barcode, coalesce(s.code, '') AS style
    FROM folded_tickets JOIN folded_styles s USING (style_id)
    WHERE store_id = 1 AND s.active
) USING (barcode)
GROUP BY style
