WITH loaded AS (
    SELECT ccr_id, c.ccr_code, capacity_per_day, fol_horizon, backlog_minutes, count(row_no) AS load_rows,
           count(row_no) - count(orderload_on_ccr) AS unknown_rows, coalesce(sum(orderload_on_ccr), 0) AS load_minutes
    FROM {opening_minutes} c LEFT JOIN {bom_loads} USING (ccr_id)
    GROUP BY ALL
)
SELECT ccr_id, ccr_code, load_rows, unknown_rows, load_minutes, backlog_minutes,
       CASE WHEN capacity_per_day > 0 THEN (backlog_minutes + load_minutes) / capacity_per_day END AS days_to_clear,
       days_to_clear > fol_horizon AS over_horizon
FROM loaded
