-- The text of every feed file.
-- uses: build_import_feed
SELECT source_file, 1 + row_number() OVER (PARTITION BY source_file ORDER BY row_num) AS line_no,
    array_to_string([if(regexp_matches(cell, '[",\r\n]'), format('"{}"', replace(cell, '"', '""')), cell)
        FOR cell IN cells], ',') AS line
FROM (SELECT source_file, row_num, list_value(*COLUMNS(* EXCLUDE (source_file, row_num))) AS cells
    FROM build_import_feed)
UNION ALL
SELECT DISTINCT source_file, 1,
    'Item,ID,Name,Type,SKU,Options,Inventory,Current Stock,Price,Search Keywords,UPC/EAN,Free Shipping,Fixed Shipping Cost,Weight,Width,Height,Depth,Is Visible,Is Featured,Tax Class,Product Condition,Show Product Condition,Sort Order'
FROM build_import_feed
