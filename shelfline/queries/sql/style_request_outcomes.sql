-- uses: requested_codes, folded_tickets
SELECT code AS style_key, times_requested,
    CASE
        WHEN count(sku_id) = 0 THEN 'unknown'
        WHEN NOT bool_or(store_id = 1) THEN 'other_stores_only'
        WHEN NOT bool_or(store_id = 1 AND active) THEN 'inactive'
        WHEN NOT bool_or(store_id = 1 AND active AND sellable) THEN 'out_of_season'
        ELSE 'extracted'
    END AS outcome,
    count(*) FILTER (store_id = 1 AND active AND sellable) AS eligible_tickets
FROM (SELECT code, count(*) AS times_requested FROM requested_codes GROUP BY code) LEFT JOIN folded_tickets USING (code)
GROUP BY code, times_requested
