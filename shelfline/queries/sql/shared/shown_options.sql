-- The feeding store's tickets with their options as the storefront compares them.
-- uses: folded_tickets
SELECT code AS style, upper(rtrim(color, ' ')) AS color, upper(rtrim(size, ' ')) AS size,
    upper(rtrim(width, ' ')) AS width,
    sku_id, [upper(rtrim(siz, ' ')), upper(rtrim(attr1, ' '))] AS before_cleaning
FROM folded_tickets
WHERE store_id = 1 AND code IS NOT NULL
