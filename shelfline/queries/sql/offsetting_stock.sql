WITH balances AS (SELECT sku_id, store_id, coalesce(sum(qoh), 0) AS balance FROM sku_report GROUP BY ALL)
SELECT sku_id, sum(greatest(balance, 0))::BIGINT AS positive_units, sum(least(balance, 0))::BIGINT AS negative_units,
    sum(balance) <= 0 AS hidden, first(store_id ORDER BY balance DESC, store_id) AS best_store,
    first(store_id ORDER BY balance, store_id) AS worst_store
FROM balances
GROUP BY sku_id
HAVING max(balance) > 0 AND min(balance) < 0
