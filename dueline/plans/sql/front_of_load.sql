WITH queued AS MATERIALIZED {bom_queues}
SELECT row_no, order_id, item_id, route_id, ccr_id, ccr_code, orderload_on_ccr, fol_on_ccr,
       max_orderload_on_ccr, max_fol_on_ccr, ccr_code_with_max_fol
FROM queued LEFT JOIN {line_maxima} USING (order_id, item_id)
