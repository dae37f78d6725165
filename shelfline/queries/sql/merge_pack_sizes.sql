-- uses: requested_file
WITH staged AS (SELECT *, upper(rtrim(product, ' ')) AS code, row_priority = '1' AS is_header FROM requested_file),
packs AS (
    SELECT *, upper(rtrim(part.stem, ' ')) AS family, upper(part.unit) AS unit, try_cast(part.number AS DOUBLE) AS amount
    FROM (
        SELECT *, regexp_extract(name, '(?si)^(.*) (\d+(?:\.\d+)?) ?(LB|OZ|CT) *$', ['stem', 'number', 'unit']) AS part
        FROM staged
        WHERE is_header
    )
    WHERE family <> ''
),
members AS (
    SELECT code, part.number || unit AS pack, row_number() OVER kin AS place,
        first_value({'row_num': row_num, 'product': product, 'brand': brand, 'name': rtrim(part.stem, ' ')}) OVER kin
            AS leader,
        array_to_string((list(rtrim(product, ' ')) OVER kin)[2:], ', ') AS other_codes
    FROM packs
    WINDOW kin AS (PARTITION BY family, unit ORDER BY amount DESC, row_num
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY min(amount) OVER kin < max(amount) OVER kin
),
merged AS (
    SELECT *, place IS NOT NULL AND is_header AS leads,
        min(if(is_header, NULL, try_cast(price AS DECIMAL(19, 2)))) OVER (PARTITION BY leader) AS lowest
    FROM staged LEFT JOIN members USING (code)
    WHERE NOT is_header OR coalesce(place, 1) = 1
)
SELECT 1 + row_number() OVER (ORDER BY coalesce(leader.row_num, merged.row_num), NOT is_header, place, merged.row_num)
        AS row_num,
    coalesce(leader.product, product) AS product, if(leads, other_codes, search_keywords) AS search_keywords,
    if(leads, leader.name, name) AS name, if(leads, coalesce(lowest::VARCHAR, ''), price) AS price,
    item_type, upc, primary_barcode, if(is_header, size, coalesce(pack, size)) AS size, width, color,
    coalesce(leader.brand, brand) AS brand, pref_vendor, row_priority
FROM merged
