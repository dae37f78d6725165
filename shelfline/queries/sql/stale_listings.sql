-- uses: listed_codes, folded_styles, folded_stock
SELECT code AS styleid,
    CASE
        WHEN NOT EXISTS (FROM folded_styles s WHERE s.code = l.code) THEN 'unknown'
        WHEN NOT EXISTS (FROM folded_styles s WHERE s.code = l.code AND s.active) THEN 'inactive'
        WHEN units <= 0 THEN 'out_of_stock'
        WHEN NOT EXISTS (FROM folded_stock r WHERE r.code = l.code AND r.sellable) THEN 'out_of_season'
    END AS reason,
    units
FROM (
    SELECT code, coalesce(sum(qoh), 0)::BIGINT AS units
    FROM (SELECT DISTINCT code FROM listed_codes WHERE filled) LEFT JOIN folded_stock USING (code)
    GROUP BY code
) l
WHERE reason IS NOT NULL
