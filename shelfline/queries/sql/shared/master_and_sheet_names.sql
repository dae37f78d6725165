-- Each style's description next to the names that sheets give it.
SELECT DISTINCT lower(description) AS description, lower(name) AS name
FROM styles JOIN staging_rows ON style = product
WHERE name <> ''
