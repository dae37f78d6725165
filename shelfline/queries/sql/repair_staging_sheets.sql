-- uses: read_prices, restore_lost_headers
SELECT source_file, row_num, false AS restored, trimmed_product AS product, search_keywords, name,
    coalesce(repaired, price) AS price, item_type, upc, primary_barcode, size, width, color, brand, pref_vendor,
    row_priority
FROM read_prices
UNION ALL
SELECT source_file, row_num, true, product, search_keywords, name, price, item_type, '', '', '', '', '', '', '', '1'
FROM restore_lost_headers
WHERE origin <> 'none'
