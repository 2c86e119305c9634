SELECT order_id, item_code, plant_code, parent_code, order_remaining, ccr_id, ccr_code, touch_time_in_mins,
       order_remaining / touch_time_in_mins AS orderload_sfg
FROM {component_allocation} JOIN {item_touch_times} USING (item_code)
WHERE touch_time_in_mins IS DISTINCT FROM 0
