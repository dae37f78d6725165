-- uses: requested_records as staging_rows, build_import_feed
SELECT * EXCLUDE (source_file) FROM build_import_feed
