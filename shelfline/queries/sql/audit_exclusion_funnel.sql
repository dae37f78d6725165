-- uses: folded_stock
WITH staged AS (
    SELECT code, qoh,
        CASE
            WHEN listed THEN 'listed'
            WHEN NOT sellable THEN 'season'
            WHEN NOT audited THEN 'department'
            WHEN NOT active THEN 'no_active_style'
            WHEN NOT described THEN 'description'
            WHEN coalesce(sum(qoh) OVER (PARTITION BY line_key, price, first_rcvd), 0) <= 0 THEN 'no_net_stock'
            ELSE 'reported'
        END AS stage
    FROM folded_stock
)
SELECT stage, count(*) AS stock_rows, count(DISTINCT code) AS styles, coalesce(sum(qoh), 0)::BIGINT AS units
FROM staged
GROUP BY stage
