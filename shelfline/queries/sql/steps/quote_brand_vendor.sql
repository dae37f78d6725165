SELECT sku_id, store_id, brand, of6, format('"{}"', coalesce(brand, '')) AS quoted_brand,
    format('"{}"', coalesce(of6, '')) AS pref_vendor
FROM tickets
