WITH prices AS (SELECT DISTINCT style_id, sku_id, price FROM tickets WHERE store_id = 1 AND style_id IS NOT NULL),
medians AS (
    SELECT style_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price FROM prices WHERE price > 0
    GROUP BY style_id
)
SELECT style_id, sku_id, price, median_price,
    CASE
        WHEN price IS NULL THEN 'missing'
        WHEN price <= 0 THEN 'not_positive'
        WHEN price > 5 * median_price THEN 'too_high'
        WHEN 5 * price < median_price THEN 'too_low'
    END AS problem
FROM prices LEFT JOIN medians USING (style_id)
WHERE problem IS NOT NULL
