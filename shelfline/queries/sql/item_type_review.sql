-- uses: folded_tickets
SELECT folded_typ AS typ, mkt_group AS of2, rule, item_type, count(DISTINCT style_id) AS styles,
    count(DISTINCT sku_id) AS skus
FROM folded_tickets
GROUP BY ALL
