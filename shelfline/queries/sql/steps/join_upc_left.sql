FROM tickets LEFT JOIN (SELECT sku_id, lookup AS upc FROM sku_lookups WHERE typ = 1) USING (sku_id)
