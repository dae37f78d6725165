-- The styles that learn_storefront_categories clusters, with the market group shown next to each.
-- uses: folded_styles, folded_tickets
SELECT style_id, coalesce(first(mkt_group ORDER BY records DESC, mkt_group), '') AS mkt_group
FROM folded_styles
LEFT JOIN (SELECT style_id, mkt_group, count(*) AS records FROM folded_tickets GROUP BY ALL) USING (style_id)
WHERE active AND folded_description <> ''
GROUP BY style_id
