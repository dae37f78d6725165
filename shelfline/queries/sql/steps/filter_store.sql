FROM tickets WHERE store_id = 1
