-- uses: unlisted_lines
WITH valued AS (
    SELECT upper(rtrim(dept, ' ')) AS dept, code AS style, sum(units)::BIGINT AS total_units,
        sum(units * coalesce(price, 0))::DECIMAL(38, 2) AS stock_value
    FROM unlisted_lines
    GROUP BY ALL
)
SELECT dept, (row_number() OVER (PARTITION BY dept ORDER BY stock_value DESC, style))::INT AS place, style,
    total_units AS units, stock_value
FROM valued
QUALIFY place <= 10
