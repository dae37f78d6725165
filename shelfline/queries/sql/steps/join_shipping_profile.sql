-- uses: sheet_cells
SELECT item_type, count(*) AS products, shipping[1] AS tax_class, shipping[2] AS weight, shipping[3] AS width,
    shipping[4] AS height, shipping[5] AS depth
FROM sheet_cells
WHERE is_header
GROUP BY item_type, shipping
