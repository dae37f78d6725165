-- The non-blank lines of the barcode list as the POS compares them, with repeats.
SELECT upper(rtrim(barcode, ' ')) AS barcode FROM barcode_keys WHERE regexp_matches(barcode, '[^\s\v\x{85}\pZ]')
