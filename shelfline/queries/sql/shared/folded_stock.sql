-- Every stock row with the key of its audit line and the outcome of each audit test.
-- uses: folded_styles, listed_codes
SELECT *,
    EXISTS (FROM listed_codes l WHERE l.code = r.code) AS listed,
    EXISTS (FROM folded_styles s WHERE s.active AND s.code = r.code) AS active,
    EXISTS (FROM folded_styles s WHERE s.active AND s.code = r.code AND s.folded_description = r.folded_description)
        AS described
FROM (
    SELECT *,
        upper(rtrim(style, ' ')) AS code,
        upper(rtrim(description, ' ')) AS folded_description,
        coalesce(upper(rtrim(of2, ' ')), '') AS mkt_group,
        [upper(rtrim(text, ' ')) FOR text IN [of2, dept, typ, subtyp_1, brand, style, description, of1]] AS line_key,
        coalesce(NOT list_contains(['NSTOCK', 'DISCO', 'SO', ''], upper(rtrim(of1, ' '))), false) AS sellable,
        coalesce(NOT contains(upper(dept), 'IMPULSE'), false) AS audited
    FROM sku_report
) r
