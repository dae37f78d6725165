-- uses: storefront_barcodes
FROM tickets WHERE upper(rtrim(lookup, ' ')) IN (FROM storefront_barcodes)
