-- uses: unlisted_lines
SELECT coalesce(upper(rtrim(of2, ' ')), '') AS mkt_group,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' WHEN age > 365 THEN '366+'
        ELSE 'unknown' END AS age_band,
    count(DISTINCT code) AS styles, sum(units)::BIGINT AS units,
    sum(units * coalesce(price, 0))::DECIMAL(38, 2) AS stock_value
FROM (SELECT *, (SELECT max(first_rcvd)::DATE FROM sku_report) - first_rcvd::DATE AS age FROM unlisted_lines)
GROUP BY ALL
