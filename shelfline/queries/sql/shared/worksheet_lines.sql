-- Every audit line with stock on hand, laid out as the worksheet.
-- uses: stock_lines
SELECT code, reportable,
    of2 AS mkt_group, dept, typ AS product_type, subtyp_1 AS subtype_1, brand, style AS product,
    replace(description, '"', '""') AS description, price::VARCHAR AS retail_price, of1 AS season,
    coalesce(strftime(first_rcvd, '%m/%d/%Y'), '########') AS first_rcvd,
    '' AS added, '' AS needs_description, '' AS needs_photo, '' AS notes
FROM stock_lines
