-- uses: folded_styles
SELECT style_id, style, description, status_finish FROM folded_styles WHERE active
