-- The operations with their load from allocation batches and components.
SELECT *, orderload_on_ccr_due_to_fg + orderload_on_ccr_due_to_sfg AS orderload_on_ccr
FROM (
    SELECT o.*, a.order_remaining,
           CASE WHEN o.touch_time_in_mins <> 0 THEN a.order_remaining / o.touch_time_in_mins
                ELSE 0 END AS orderload_on_ccr_due_to_fg,
           coalesce(c.orderload_on_ccr_due_to_sfg, 0) AS orderload_on_ccr_due_to_sfg
    FROM {operations} o
    LEFT JOIN {order_allocation} a
           ON a.order_id = o.order_id AND a.item_code = o.item_code AND a.plant_code = o.plant_code
    LEFT JOIN {component_load_totals} c
           ON c.order_id = o.order_id AND c.ccr_code = o.ccr_code AND c.plant_code = o.plant_code
)
