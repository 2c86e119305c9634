-- One row per run and line of `queued`.
SELECT run, today, order_id, item_id,
       max(orderload_on_ccr) AS max_orderload_on_ccr,
       max(fol_on_ccr) AS max_fol_on_ccr,
       max(residual_buffer) AS residual_buffer,
       first(ccr_code ORDER BY fol_on_ccr DESC, ccr_id) FILTER (fol_on_ccr IS NOT NULL) AS ccr_code_with_max_fol,
       first(cr_duedate ORDER BY seq NULLS LAST, row_no) AS cr_duedate,
       first(plant_code ORDER BY seq NULLS LAST, row_no) AS plant_code,
       min(seq) AS seq
FROM queued
WHERE item_id IS NOT NULL
GROUP BY run, today, order_id, item_id
