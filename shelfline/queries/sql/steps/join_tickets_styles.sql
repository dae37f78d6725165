SELECT style_id, t.* EXCLUDE (style_id), s.style AS master_style, status_finish
FROM tickets t JOIN styles s USING (style_id)
