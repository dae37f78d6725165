-- The labels of learn_style_price.
SELECT style_id, quantile_disc(price, 0.5) FILTER (price > 0) AS label
FROM tickets
WHERE style_id IS NOT NULL
GROUP BY style_id
