-- uses: sheet_cells
WITH RECURSIVE products AS MATERIALIZED (FROM sheet_cells WHERE is_header AND header_code <> ''),
successors AS MATERIALIZED (
    SELECT upper(seed) AS code, last(header_code ORDER BY saved_at, source_file, row_num) AS successor
    FROM (SELECT *, unnest(seeds) AS seed FROM products)
    WHERE code <> header_code AND code IN (SELECT header_code FROM products)
    GROUP BY code
),
-- Walking backwards from the current codes never enters a cycle.
walked AS (
    SELECT code, successor AS current_code, 1::BIGINT AS hops FROM successors
    WHERE successor NOT IN (SELECT code FROM successors)
    UNION ALL
    SELECT s.code, current_code, hops + 1 FROM walked w JOIN successors s ON s.successor = w.code
)
SELECT code, successor, current_code, hops FROM successors LEFT JOIN walked USING (code)
