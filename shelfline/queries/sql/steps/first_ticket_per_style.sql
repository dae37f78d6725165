-- uses: folded_tickets, requested_codes
SELECT DISTINCT ON (code) style, sku_id, description, price, brand, of6, typ, of2
FROM folded_tickets
WHERE store_id = 1 AND active AND sellable AND code IN (FROM requested_codes)
ORDER BY upper(rtrim(description, ' ')) NULLS FIRST, price NULLS FIRST, sku_id, style, description NULLS FIRST,
    brand NULLS FIRST, of6 NULLS FIRST, typ NULLS FIRST, of2 NULLS FIRST
