-- The audit lines that are reported against the listed-styles table.
-- uses: stock_lines, listed_codes
FROM stock_lines WHERE reportable AND code NOT IN (SELECT code FROM listed_codes)
