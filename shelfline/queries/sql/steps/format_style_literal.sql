SELECT style_id, style, chr(39) || coalesce(style, '') || chr(39) || ',' AS style_literal FROM styles
