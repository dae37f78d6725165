SELECT sku_id, store_id, description, replace(description, '"', '""') AS escaped_description FROM sku_report
