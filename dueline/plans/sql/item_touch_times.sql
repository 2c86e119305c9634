SELECT item_code, ccr_code, ccr_name, ccr_id, touch_time_in_mins,
       capacity_per_day, working_hours_per_day, schedule_horizon, fol_horizon, residual_buffer
FROM {master_item} JOIN {map_ccr_itemtype} USING (item_type_id) JOIN {master_ccr} USING (ccr_id)
