-- uses: folded_styles
SELECT min(coalesce(style, '')) AS style FROM folded_styles GROUP BY coalesce(code, '')
