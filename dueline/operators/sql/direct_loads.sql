-- The operations with their load from pending quantities.
SELECT o.*, d.pending_ccr_qty, d.pending_ccr_qty / nullif(o.touch_time_in_mins, 0) AS orderload_on_ccr
FROM {operations} o
LEFT JOIN {order_data} d ON d.order_id = o.order_id AND d.item_id = o.item_id
