FROM sku_report WHERE NOT contains(upper(dept), 'IMPULSE')
