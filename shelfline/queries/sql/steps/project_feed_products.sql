-- uses: build_import_feed
FROM build_import_feed WHERE item = 'Product'
