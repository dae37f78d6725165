-- uses: sheet_cells
WITH pairs AS (
    SELECT DISTINCT lower(entry) AS keyword, header_code AS product
    FROM (SELECT unnest(keywords) AS entry, header_code FROM sheet_cells WHERE is_header AND header_code <> '')
)
SELECT keyword, count(*) AS products, count(*) / (SELECT count(DISTINCT product) FROM pairs) AS share,
    list(product ORDER BY product)[:5] AS first_products
FROM pairs
GROUP BY keyword
