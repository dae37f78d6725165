-- uses: listed_codes
FROM sku_report WHERE upper(rtrim(style, ' ')) NOT IN (SELECT code FROM listed_codes)
