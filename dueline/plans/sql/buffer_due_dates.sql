WITH maxima AS (
    SELECT *, DATE '2025-10-17' AS today, 0 AS max_orderload_on_ccr, 0 AS max_fol_on_ccr, 0 AS residual_buffer
    FROM {sequenced_orders} LEFT JOIN {master_plant} USING (plant_id)
),
buffers AS {item_master_plant}
SELECT row_no, order_id, item_id, plant_code, cr_duedate, procurement_buffer, production_buffer, buffer_duedate,
       buffer_duedate <= cr_duedate AS request_feasible
FROM {computed_dates}
