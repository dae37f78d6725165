-- uses: feed_lines
FROM feed_lines
