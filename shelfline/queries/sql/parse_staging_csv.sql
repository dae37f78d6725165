WITH numbered AS (
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS row_num,
        if(row_num = 1, ltrim(line, chr(65279)), line) AS text
    FROM staging_lines
    WHERE line <> ''
),
split AS (
    SELECT source_file, row_num, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), ltrim(field, ' ' || chr(9)))
        FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM numbered
),
titled AS (SELECT source_file, [lower(title) FOR title IN fields] AS titles FROM split WHERE row_num = 1),
picked AS (
    SELECT source_file, row_num, [
        coalesce(fields[list_position(titles, title)], '')
        FOR title IN [
            'product', 'search keywords', 'name', 'price', 'item type', 'upc', 'primary barcode', 'size', 'width',
            'color', 'brand', 'prefvendor', 'rowpriority'
        ]
    ] AS cell
    FROM split JOIN titled USING (source_file)
    WHERE row_num > 1
)
SELECT source_file, row_num, cell[1] AS product, cell[2] AS search_keywords, cell[3] AS name, cell[4] AS price,
    cell[5] AS item_type, cell[6] AS upc, cell[7] AS primary_barcode, cell[8] AS size, cell[9] AS width,
    cell[10] AS color, cell[11] AS brand, cell[12] AS pref_vendor, cell[13] AS row_priority
FROM picked
