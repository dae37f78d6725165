-- uses: read_prices, folded_tickets
WITH starts AS (
    SELECT *, upper(trimmed_product) AS code
    FROM read_prices
    QUALIFY code <> lag(code, 1, '') OVER (PARTITION BY source_file ORDER BY row_num)
),
in_sheets AS (
    SELECT DISTINCT ON (code) code, ['sheet', search_keywords, name, coalesce(repaired, price), item_type] AS cells
    FROM starts
    WHERE trimmed_name <> ''
    ORDER BY saved_at DESC, source_file DESC, row_num DESC
),
in_pos AS (
    SELECT DISTINCT ON (typed) regexp_replace(code, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS typed,
        ['pos', '', coalesce(description, ''), coalesce(price::VARCHAR, ''), item_type] AS cells
    FROM folded_tickets
    WHERE store_id = 1
    ORDER BY upper(rtrim(description, ' ')) NULLS FIRST, price NULLS FIRST, sku_id, description NULLS FIRST,
        brand NULLS FIRST, of6 NULLS FIRST, typ NULLS FIRST, of2 NULLS FIRST
),
found AS (
    SELECT source_file, row_num, trimmed_product AS product, coalesce(s.cells, p.cells, ['none']) AS cell
    FROM starts o
    LEFT JOIN in_sheets s ON s.code = nullif(o.code, '')
    LEFT JOIN in_pos p ON p.typed = nullif(o.code, '')
    WHERE trimmed_primary_barcode <> ''
)
SELECT source_file, row_num, product, cell[1] AS origin, cell[2] AS search_keywords, cell[3] AS name,
    cell[4] AS price, cell[5] AS item_type
FROM found
