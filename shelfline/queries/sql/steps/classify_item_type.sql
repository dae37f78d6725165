-- uses: folded_tickets
SELECT sku_id, store_id, typ, of2, item_type FROM folded_tickets
