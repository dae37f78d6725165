-- uses: audit_unlisted_stock
SELECT 1 + row_number() OVER (
        ORDER BY upper(rtrim(brand, ' ')) NULLS FIRST, upper(rtrim(season, ' ')), upper(rtrim(product, ' ')),
            mkt_group NULLS FIRST, dept, product_type NULLS FIRST, subtype_1 NULLS FIRST, brand, product, description,
            retail_price NULLS FIRST, season, first_rcvd
    ) AS row_num,
    *
FROM audit_unlisted_stock
