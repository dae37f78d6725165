-- uses: folded_stock
SELECT sku_id, store_id, of2, dept, typ, subtyp_1, brand, style, description, price, of1, first_rcvd, qoh
FROM folded_stock
WHERE described
