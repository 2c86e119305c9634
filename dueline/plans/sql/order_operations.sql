SELECT row_no, order_id, item_id, cr_duedate, seq, route_id, ccr_id, ccr_code, residual_buffer,
       item_code, item_type_id, touch_time_in_mins, plant_code
FROM {operations}
