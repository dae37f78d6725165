SELECT sku_id, store_id, lookup, coalesce(rtrim(lookup, ' ')[:30], '') AS primary_barcode FROM tickets
