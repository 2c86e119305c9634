SELECT order_id, item_id, row_no, cr_duedate, seq, plant_id, entry_timestamp,
       count(*) OVER (PARTITION BY order_id, item_id) AS times_received
FROM {sequenced_orders}
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY entry_timestamp DESC NULLS LAST, row_no DESC) = 1
