WITH lowest AS (SELECT sku_id, store_id, min(price) AS price FROM tickets GROUP BY ALL)
SELECT sku_id, other.store_id, online.price AS online_price, other.price AS store_price,
    other.price - online.price AS difference, other.price::DOUBLE / nullif(online.price, 0)::DOUBLE AS ratio
FROM lowest online JOIN lowest other USING (sku_id)
WHERE online.store_id = 1 AND other.price <> online.price
