-- The non-blank lines of the style list as the POS compares them, with repeats.
SELECT upper(rtrim(style_key, ' ')) AS code FROM style_keys WHERE regexp_matches(style_key, '[^\s\v\x{85}\pZ]')
