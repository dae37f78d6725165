-- The staging file of the requested styles, as the input of a feed.
-- uses: requested_file
SELECT '' AS source_file, * EXCLUDE (line) FROM requested_file
