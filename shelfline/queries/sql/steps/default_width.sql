-- uses: folded_tickets
SELECT sku_id, store_id, attr2, width FROM folded_tickets
