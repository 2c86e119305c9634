SELECT row_no, order_id, item_id, cr_duedate, seq, plant_id, entry_timestamp FROM {sequenced_orders}
