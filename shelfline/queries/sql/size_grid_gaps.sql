-- uses: shown_options
WITH offered AS (
    SELECT style, option, coalesce(list(DISTINCT value) FILTER (value <> ''), ['']) AS choices
    FROM (SELECT style, unnest(['color', 'size', 'width']) AS option, unnest([color, size, width]) AS value
        FROM shown_options)
    GROUP BY ALL
)
SELECT style, color, size, width
FROM (SELECT style, unnest(choices) AS color FROM offered WHERE option = 'color')
JOIN (SELECT style, unnest(choices) AS size FROM offered WHERE option = 'size') USING (style)
JOIN (SELECT style, unnest(choices) AS width FROM offered WHERE option = 'width') USING (style)
EXCEPT
SELECT style, color, size, width FROM shown_options
