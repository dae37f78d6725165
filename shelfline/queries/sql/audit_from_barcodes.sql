-- uses: worksheet_lines, resolve_listed_styles
SELECT * EXCLUDE (code, reportable)
FROM worksheet_lines
WHERE reportable AND code NOT IN (SELECT upper(rtrim(style, ' ')) FROM resolve_listed_styles)
