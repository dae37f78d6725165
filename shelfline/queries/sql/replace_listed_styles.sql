-- uses: listed_codes, resolve_listed_styles
WITH old_list AS (SELECT code AS styleid, count(*) AS entries FROM listed_codes WHERE filled GROUP BY code),
new_list AS (
    SELECT upper(rtrim(style, ' ')) AS styleid, true AS resolved
    FROM resolve_listed_styles
    WHERE regexp_matches(style, '[^\s\v\x{85}\pZ]')
)
SELECT styleid, CASE WHEN entries IS NULL THEN 'added' WHEN resolved THEN 'kept' ELSE 'removed' END AS change,
    coalesce(entries, 0) AS old_rows
FROM old_list FULL JOIN new_list USING (styleid)
