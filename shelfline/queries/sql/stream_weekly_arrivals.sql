-- uses: folded_stock
SELECT date_trunc('week', first_rcvd)::DATE AS week_start, mkt_group, count(*) AS stock_rows,
    coalesce(sum(qoh), 0)::BIGINT AS units, coalesce(sum(qoh) FILTER (NOT listed), 0)::BIGINT AS unlisted_units
FROM (SELECT DISTINCT * FROM folded_stock WHERE first_rcvd IS NOT NULL)
GROUP BY ALL
