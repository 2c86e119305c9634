WITH loads AS MATERIALIZED (SELECT *, 0 AS priority FROM {bom_loads}),
finished AS (
    SELECT order_id, item_id FROM {order_data} GROUP BY ALL HAVING count(*) FILTER (pending_ccr_qty = 0) = count(*)
),
run_loads AS (
    SELECT *, 'old' AS run, DATE '2025-10-10' AS today FROM loads WHERE entry_timestamp < TIMESTAMP '2025-10-10'
    UNION ALL
    SELECT *, 'new', DATE '2025-10-17' FROM loads ANTI JOIN finished USING (order_id, item_id)
),
compared AS (
    SELECT order_id, item_id, bool_or(run = 'old') AS in_old, bool_or(run = 'new') AS in_new,
           max(due_date) FILTER (run = 'old') AS old_due_date, max(due_date) FILTER (run = 'new') AS new_due_date
    FROM {quotes_of_loads}
    GROUP BY ALL
)
SELECT order_id, item_id,
       CASE WHEN NOT in_old THEN 'inserted'
            WHEN NOT in_new THEN 'deleted'
            WHEN old_due_date IS DISTINCT FROM new_due_date THEN 'updated'
            ELSE 'unchanged' END AS action,
       old_due_date, new_due_date
FROM compared
