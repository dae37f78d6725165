SELECT sku_id, store_id, price, price::VARCHAR AS retail_price FROM sku_report
