-- The prices whose quantiles approx_price_quantiles estimates.
-- uses: folded_tickets
SELECT mkt_group, folded_typ AS typ, list(price ORDER BY price) AS prices
FROM folded_tickets
WHERE price > 0
GROUP BY ALL
