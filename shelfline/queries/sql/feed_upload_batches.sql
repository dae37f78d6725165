-- uses: feed_rows
WITH RECURSIVE blocks AS MATERIALIZED (
    SELECT source_file, run_start, min(row_num) AS first_row, max(row_num) AS last_row, count(*) AS size,
        row_number() OVER (PARTITION BY source_file ORDER BY min(row_num)) AS place
    FROM feed_rows
    GROUP BY source_file, run_start
),
packed AS (
    SELECT source_file, place, 1::BIGINT AS batch_no, size AS filled FROM blocks WHERE place = 1
    UNION ALL
    SELECT b.source_file, b.place, batch_no + (filled + size > 100)::INT, if(filled + size > 100, size, filled + size)
    FROM packed p JOIN blocks b ON b.source_file = p.source_file AND b.place = p.place + 1
)
SELECT source_file, batch_no, min(first_row) AS first_row, max(last_row) AS last_row, count(run_start) AS products,
    sum(size)::BIGINT AS feed_rows
FROM blocks JOIN packed USING (source_file, place)
GROUP BY ALL
