-- uses: folded_tickets, folded_styles, storefront_barcodes
WITH taken AS (
    SELECT master.code AS style, sku_id, sellable,
        if(regexp_matches(barcode, '[^\s\v\x{85}\pZ]'), barcode, NULL) AS barcode,
        bool_or(coalesce(barcode IN (FROM storefront_barcodes), false)) OVER (PARTITION BY sku_id) AS online
    FROM folded_tickets JOIN folded_styles AS master USING (style_id)
    WHERE store_id = 1 AND master.active AND regexp_matches(master.code, '[^\s\v\x{85}\pZ]')
)
SELECT style, sku_id, min(barcode) AS barcode, units, online_skus
FROM taken
JOIN (SELECT style, count(DISTINCT sku_id) AS online_skus FROM taken WHERE online GROUP BY style) USING (style)
JOIN (SELECT sku_id, sum(qoh)::BIGINT AS units FROM sku_report GROUP BY sku_id) USING (sku_id)
WHERE NOT online AND units > 0
GROUP BY style, sku_id, units, online_skus
HAVING bool_or(sellable)
