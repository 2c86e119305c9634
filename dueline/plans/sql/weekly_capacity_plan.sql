WITH weeks AS (
    SELECT ccr_id, date_trunc('week', greatest(cr_duedate, DATE '2025-10-17'))::DATE AS week_start,
           sum(orderload_on_ccr) AS load_minutes
    FROM {bom_loads}
    WHERE orderload_on_ccr IS NOT NULL
    GROUP BY ALL
),
planned AS (
    SELECT weeks.*, sum(load_minutes) OVER (PARTITION BY ccr_id ORDER BY week_start) AS cumulative_minutes,
           capacity_per_day * (week_start + 6 - DATE '2025-10-17' + 1) AS available_minutes
    FROM weeks JOIN {master_ccr} USING (ccr_id)
)
SELECT *, CASE WHEN cumulative_minutes < available_minutes THEN 0
               ELSE cumulative_minutes - available_minutes END AS shortfall_minutes
FROM planned
