-- Every ticket with the values and tests that the jobs derive from it.
-- uses: folded_styles
SELECT *,
    CASE rule WHEN 'footwear' THEN '1' WHEN 'sock_insole' THEN '2' WHEN 'apparel' THEN '3' WHEN 'bottoms' THEN '5'
        ELSE '4' END AS item_type
FROM (
    SELECT *,
        upper(rtrim(style, ' ')) AS code,
        upper(rtrim(lookup, ' ')) AS barcode,
        coalesce(upper(rtrim(typ, ' ')), '') AS folded_typ,
        coalesce(upper(rtrim(of2, ' ')), '') AS mkt_group,
        coalesce(upper(rtrim(brand, ' ')), '') AS folded_brand,
        coalesce(style_id IN (SELECT style_id FROM folded_styles WHERE active), false) AS active,
        coalesce(NOT list_contains(['NSTOCK', 'DISCO', 'SO', ''], upper(rtrim(of1, ' '))), false) AS sellable,
        regexp_replace(upper(siz), '[/_]', '', 'g') AS bare_size,
        regexp_replace(upper(attr1), '[/_]', '', 'g') AS bare_color,
        if(rtrim(bare_size, ' ') <> 'NA', bare_size, 'One Size') AS size,
        if(rtrim(bare_color, ' ') <> 'NA', bare_color, '') AS color,
        coalesce(attr2, '') AS width,
        CASE
            WHEN regexp_matches(folded_typ, 'SOCKS|INSOL') THEN 'sock_insole'
            WHEN mkt_group = 'FOOT' THEN 'footwear'
            WHEN regexp_matches(folded_typ, '^(BOTDEN|BOTND)') THEN 'bottoms'
            WHEN mkt_group = 'APPAR' THEN 'apparel'
            WHEN mkt_group = 'PET' THEN 'pet'
            ELSE 'default'
        END AS rule
    FROM tickets
)
