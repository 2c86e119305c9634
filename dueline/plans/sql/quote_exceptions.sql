WITH queued AS MATERIALIZED {bom_queues},
checked AS MATERIALIZED (
    SELECT row_no, order_id, item_id, lacks_buffer, lacks_buffer IS NOT NULL AS quoted,
           order_id IS NULL OR item_id IS NULL AS null_key,
           row_no IN (SELECT row_no FROM queued) AS routed
    FROM {sequenced_orders} LEFT JOIN {quoted_lines} USING (order_id, item_id)
),
reasons AS (
    SELECT row_no, 'null_key' AS reason FROM checked WHERE null_key
    UNION SELECT row_no, 'no_route' FROM checked WHERE NOT routed
    UNION SELECT row_no, 'unknown_item' FROM queued WHERE item_code IS NULL
    UNION SELECT row_no, 'no_touch_time' FROM queued WHERE coalesce(touch_time_in_mins, 0) = 0
    UNION SELECT row_no, 'null_load' FROM queued WHERE orderload_on_ccr IS NULL
    UNION SELECT row_no, 'null_queue' FROM queued WHERE fol_on_ccr IS NULL
    UNION SELECT row_no, 'no_bottleneck' FROM checked WHERE routed AND NOT quoted
    UNION SELECT row_no, 'no_buffer' FROM checked WHERE lacks_buffer
)
SELECT row_no, reason, order_id, item_id, quoted
FROM reasons JOIN checked USING (row_no)
WHERE null_key = (reason = 'null_key')
