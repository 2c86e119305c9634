WITH loads AS MATERIALIZED (SELECT *, DATE '2025-10-17' AS today, 0 AS priority FROM {bom_loads}),
busiest AS (
    SELECT ccr_id FROM loads WHERE orderload_on_ccr IS NOT NULL
    GROUP BY ccr_id ORDER BY sum(orderload_on_ccr) DESC, ccr_id LIMIT 3
),
run_loads AS (
    SELECT * REPLACE (
        orderload_on_ccr * CASE WHEN ccr_id IN (SELECT ccr_id FROM busiest) THEN 100 / run ELSE 1 END AS orderload_on_ccr
    )
    FROM (SELECT *, unnest([100, 125, 200]) AS run FROM loads)
)
SELECT run AS speed_percent, plant_code, count(*) AS lines,
       count(*) FILTER (due_date > cr_duedate) AS late_lines,
       coalesce(sum(due_date - cr_duedate), 0)::BIGINT AS days_late,
       max(fol_duedate) AS latest_fol_duedate
FROM (
    SELECT run, order_id, item_id, plant_code, cr_duedate, due_date, max(fol_duedate) AS fol_duedate
    FROM {quotes_of_loads}
    GROUP BY ALL
)
GROUP BY ALL
