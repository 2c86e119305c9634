SELECT DISTINCT order_id, item_id FROM {order_data} WHERE order_id IS NOT NULL AND item_id IS NOT NULL
