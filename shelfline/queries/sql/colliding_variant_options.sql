-- uses: shown_options
SELECT style, color, size, width, count(DISTINCT sku_id) AS skus, min(sku_id) AS first_sku_id,
    count(DISTINCT before_cleaning) > 1 AS by_cleaning
FROM shown_options
GROUP BY ALL
HAVING skus > 1
