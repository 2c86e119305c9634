WITH queued AS {bom_queues},
maxima AS (SELECT * FROM {line_maxima} WHERE ccr_code_with_max_fol IS NOT NULL),
buffers AS {item_master_plant}
SELECT DISTINCT order_id, item_id, plant_code, ccr_code_with_max_fol, procurement_buffer, production_buffer,
       max_fol_on_ccr / 1440 AS waiting_days, max_orderload_on_ccr / 1440 AS load_days,
       residual_buffer * production_buffer AS residual_days, fol_duedate
FROM {computed_dates}
