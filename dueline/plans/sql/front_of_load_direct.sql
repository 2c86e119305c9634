WITH waiting AS (
    SELECT *, 0 AS run, DATE '2025-10-17' AS today, 0 AS priority
    FROM {direct_loads} LEFT JOIN {fol_data} USING (ccr_id)
),
queued AS MATERIALIZED {queues_behind_backlog}
SELECT row_no, order_id, item_id, route_id, ccr_id, ccr_code, orderload_on_ccr, fol_on_ccr,
       max_orderload_on_ccr, max_fol_on_ccr, ccr_code_with_max_fol
FROM queued LEFT JOIN {line_maxima} USING (order_id, item_id)
