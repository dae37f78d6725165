-- uses: folded_stock
WITH stocked AS (
    SELECT mkt_group, coalesce(upper(rtrim(dept, ' ')), '') AS dept, coalesce(upper(rtrim(brand, ' ')), '') AS brand,
        code, listed AS is_listed, sum(qoh) AS units
    FROM folded_stock
    WHERE code IS NOT NULL
    GROUP BY ALL
    HAVING units > 0
)
SELECT (3 - bit_count(grouping(mkt_group, dept, brand)))::INT AS level, mkt_group, dept, brand,
    count(DISTINCT code) AS styles, count(DISTINCT code) FILTER (is_listed) AS listed, listed / styles AS coverage,
    coalesce(sum(units) FILTER (NOT is_listed), 0)::BIGINT AS unlisted_units
FROM stocked
GROUP BY ROLLUP (mkt_group, dept, brand)
HAVING count(*) > 0
