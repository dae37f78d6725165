-- Every entry of the listed-styles table as the POS compares it.
SELECT upper(rtrim(styleid, ' ')) AS code, coalesce(regexp_matches(styleid, '[^\s\v\x{85}\pZ]'), false) AS filled
FROM listed_styles
