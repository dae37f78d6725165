SELECT sku_id, store_id, first_rcvd, coalesce(strftime(first_rcvd, '%m/%d/%Y'), '########') AS received_on
FROM sku_report
