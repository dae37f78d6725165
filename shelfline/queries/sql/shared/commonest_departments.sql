-- The labels of learn_department.
-- uses: folded_stock
SELECT code AS style, first(department ORDER BY records DESC, department) FILTER (department <> '') AS label
FROM (SELECT code, upper(rtrim(dept, ' ')) AS department, count(*) AS records FROM folded_stock GROUP BY ALL)
WHERE code IS NOT NULL
GROUP BY code
