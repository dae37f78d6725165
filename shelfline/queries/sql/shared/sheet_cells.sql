-- Staging records with every computed cell that a feed row could need.
-- uses: sheet_runs
WITH parts AS (
    SELECT *,
        list_filter(
            [regexp_replace(seed, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
                FOR seed IN string_split(search_keywords, ',')],
            lambda seed: seed <> ''
        ) AS seeds,
        list_filter(regexp_split_to_array(replace(name, '&', ''), '[-/:\s\v\x{85}\pZ]'), lambda word: word <> '')
            AS words
    FROM sheet_runs
),
entries AS (
    SELECT *, [if(lower(word) = 'tshirt', 'T-Shirt', word) FOR word IN words] AS name_keywords,
        seeds || [trimmed_product] || name_keywords AS entries
    FROM parts
)
SELECT *,
    list_filter(entries, lambda entry, i: entry <> '' AND list_position(entries, entry) = i) AS keywords,
    coalesce(
        MAP {'1': [1, 5, 15, 10, 5], '2': [1, 1, 5, 3, 1], '3': [1, 2, 15, 13, 3], '5': [1, 2, 15, 13, 3]}[item_type],
        [0, 5, 10, 8, 6]
    ) AS shipping,
    item_type IN ('1', '2', '3', '4', '5') AS known_type,
    coalesce(array_to_string([
        format('Type=Rectangle|Name={}|Value={}', option[1], option[2])
        FOR option IN list_zip(
            CASE header_item_type WHEN '5' THEN ['Color', 'Waist', 'Length'] ELSE ['Color', 'Size', 'Width'] END,
            [color, size, width]
        )
        IF regexp_matches(option[2], '[^\s\v\x{85}\pZ]')
    ], ''), '') AS options,
    if(upper(price) = upper(header_price), '', price) AS price_override
FROM entries
