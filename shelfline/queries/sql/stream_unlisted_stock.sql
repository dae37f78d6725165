-- uses: folded_stock
SELECT code AS style, sum(qoh)::BIGINT AS units, count(*) AS stock_rows, count(DISTINCT store_id) AS stores
FROM folded_stock
WHERE NOT listed AND sellable AND audited AND described
GROUP BY code
HAVING units > 0
