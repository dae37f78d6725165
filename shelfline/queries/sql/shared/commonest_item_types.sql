-- The labels of learn_item_type.
-- uses: sheet_cells
SELECT trimmed_name AS name, first(item_type ORDER BY records DESC, item_type) FILTER (known_type) AS label
FROM (SELECT trimmed_name, item_type, known_type, count(*) AS records FROM sheet_cells GROUP BY ALL)
WHERE trimmed_name <> ''
GROUP BY trimmed_name
