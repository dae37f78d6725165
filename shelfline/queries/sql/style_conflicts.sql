-- uses: folded_tickets
SELECT code AS style, count(DISTINCT style_id) AS style_ids,
    count(DISTINCT coalesce(upper(rtrim(description, ' ')), '')) AS descriptions,
    count(DISTINCT [folded_typ, mkt_group]) AS types, count(DISTINCT coalesce(upper(brand), '')) AS brands,
    brands > 1 AS may_abort_feed
FROM folded_tickets
WHERE store_id = 1 AND code IS NOT NULL AND active AND sellable
GROUP BY code
HAVING greatest(style_ids, descriptions, types, brands) > 1
