-- The staging rows of every store and style, with the keys that a staging file is sorted by.
-- uses: folded_tickets
WITH eligible AS (
    SELECT *, coalesce(price::VARCHAR, '') AS price_text, format('"{}"', coalesce(brand, '')) AS quoted_brand,
        format('"{}"', coalesce(of6, '')) AS pref_vendor
    FROM folded_tickets
    WHERE active AND sellable AND regexp_matches(style, '[^\s\v\x{85}\pZ]')
),
staged AS (
    SELECT store_id, code, style AS product, '' AS search_keywords, coalesce(description, '') AS name,
        price_text AS price,
        item_type, '' AS upc, '' AS primary_barcode, '' AS size, '' AS width, '' AS color,
        quoted_brand AS brand, pref_vendor, '1' AS row_priority
    FROM (
        SELECT DISTINCT ON (store_id, code) *
        FROM eligible
        ORDER BY upper(rtrim(description, ' ')) NULLS FIRST, price NULLS FIRST, sku_id, style, description NULLS FIRST,
            brand NULLS FIRST, of6 NULLS FIRST, typ NULLS FIRST, of2 NULLS FIRST
    )
    UNION ALL
    SELECT store_id, code, style, '', '', price_text, '', coalesce(rtrim(upc, ' ')[:30], ''),
        coalesce(rtrim(lookup, ' ')[:30], ''), size, width, color, quoted_brand, pref_vendor, '0'
    FROM eligible LEFT JOIN (SELECT sku_id, lookup AS upc FROM sku_lookups WHERE typ = 1) USING (sku_id)
)
SELECT *,
    array_to_string([format('"{}"', replace(cell, '"', '""')) FOR cell IN [
        product, search_keywords, name, price, item_type, upc, primary_barcode, size, width, color, brand, pref_vendor,
        row_priority
    ]], ',') AS line,
    [upper(rtrim(cell, ' ')) FOR cell IN [brand, product, color, size, width]]
        || [if(row_priority = '1', 'header', 'variant'), primary_barcode, upc, price] AS sort_key
FROM staged
