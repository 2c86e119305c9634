WITH runs AS (
    SELECT order_id, CASE WHEN min(entry_timestamp) < TIMESTAMP '2025-10-10' THEN 1 ELSE 2 END AS run
    FROM {sequenced_orders}
    GROUP BY order_id
),
run_loads AS (SELECT *, DATE '2025-10-17' AS today, run AS priority FROM {bom_loads} JOIN runs USING (order_id)),
waiting AS (SELECT * REPLACE (0 AS run) FROM run_loads LEFT JOIN {fol_data} USING (ccr_id)),
queued AS (SELECT * REPLACE (priority AS run) FROM {queues_behind_backlog})
SELECT run AS run_no, * EXCLUDE (run, plant_code) FROM {quotes_of_queues}
