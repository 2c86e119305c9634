WITH jobs AS (
    SELECT ccr_id, row_no, order_id, item_id, today, coalesce(sum(orderload_on_ccr), 0) AS load_minutes,
           floor(max(fol_on_ccr) / 1440 + 1e-9) AS days
    FROM {bom_queues}
    WHERE fol_on_ccr IS NOT NULL
    GROUP BY ALL
)
SELECT ccr_id, row_no, row_number() OVER (PARTITION BY ccr_id ORDER BY row_no) AS position,
       order_id, item_id, load_minutes,
       CASE WHEN days BETWEEN DATE '0001-01-01' - today AND DATE '9999-12-31' - today
            THEN today + try_cast(days AS INTEGER) END AS planned_date,
       days < schedule_horizon AS in_schedule_horizon
FROM jobs JOIN {master_ccr} USING (ccr_id)
