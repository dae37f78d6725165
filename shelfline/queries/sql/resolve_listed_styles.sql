-- uses: folded_styles, folded_tickets, storefront_barcodes
SELECT min(coalesce(style, '')) AS style, chr(39) || min(coalesce(style, '')) || chr(39) || ',' AS style_literal
FROM folded_styles
WHERE active AND style_id IN (SELECT style_id FROM folded_tickets
    WHERE store_id = 1 AND barcode IN (FROM storefront_barcodes))
GROUP BY coalesce(code, '')
