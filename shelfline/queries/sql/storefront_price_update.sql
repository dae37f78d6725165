-- uses: upsert_storefront_catalog
WITH register AS (
    SELECT upper(regexp_replace(lookup, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS sku, min(price) AS new_price
    FROM tickets
    WHERE store_id = 1 AND price > 0
    GROUP BY ALL
)
SELECT own.sku, own.parent_sku, coalesce(nullif(own.price, ''), parent.price, '') AS shown_price,
    own.price = '' AS inherited, new_price
FROM upsert_storefront_catalog AS own
JOIN register ON register.sku = own.sku
LEFT JOIN upsert_storefront_catalog AS parent ON parent.item = 'Product' AND parent.sku = own.parent_sku
WHERE own.item = 'Variant'
    AND NOT (regexp_full_match(shown_price, '\d{1,15}(\.\d{1,2})?')
        AND try_cast(shown_price AS DECIMAL(19, 2)) = new_price)
