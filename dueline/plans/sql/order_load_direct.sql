SELECT row_no, order_id, item_id, route_id, ccr_id, ccr_code, plant_code,
       touch_time_in_mins, pending_ccr_qty, orderload_on_ccr
FROM {direct_loads}
