-- uses: build_import_feed
SELECT source_file, row_num, row_number() OVER (PARTITION BY source_file ORDER BY row_num) AS feed_position, item, sku
FROM build_import_feed
