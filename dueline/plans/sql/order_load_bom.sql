SELECT row_no, order_id, item_id, route_id, ccr_id, ccr_code, plant_code, order_remaining,
       orderload_on_ccr_due_to_fg, orderload_on_ccr_due_to_sfg, orderload_on_ccr
FROM {bom_loads}
