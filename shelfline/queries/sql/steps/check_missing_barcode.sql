-- uses: feed_diagnostics
FROM feed_diagnostics WHERE code = 'missing_barcode'
