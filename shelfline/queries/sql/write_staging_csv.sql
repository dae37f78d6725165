-- uses: requested_file
SELECT row_num AS line_no, line FROM requested_file
UNION ALL
SELECT 1, '"Product","Search Keywords","Name","Price","Item Type","UPC","Primary Barcode","Size","width","Color","Brand","PrefVendor","RowPriority"'
FROM requested_file
WHERE row_num = 2
