-- uses: folded_tickets
SELECT sku_id, store_id, attr1, color FROM folded_tickets
