WITH uses AS (
    SELECT unnest(regexp_split_to_array(replace(lower(description), '&', ''), '[-/:\s\v\x{85}\pZ]')) AS word
    FROM tickets
)
SELECT word, count(*) AS occurrences
FROM uses
WHERE word <> ''
GROUP BY word
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
