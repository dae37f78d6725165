-- uses: folded_tickets
SELECT sku_id, store_id, siz, size FROM folded_tickets
