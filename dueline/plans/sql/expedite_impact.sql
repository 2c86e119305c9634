WITH run_loads AS (
    SELECT *, DATE '2025-10-17' AS today, CASE WHEN run = 'new' AND cr_duedate < today THEN 0 ELSE 1 END AS priority
    FROM (SELECT *, unnest(['old', 'new']) AS run FROM {bom_loads})
),
compared AS (
    SELECT order_id, item_id,
           max(due_date) FILTER (run = 'old') AS old_due_date, max(due_date) FILTER (run = 'new') AS new_due_date
    FROM {quotes_of_loads}
    GROUP BY ALL
),
requests AS (
    SELECT order_id, item_id, coalesce(min(cr_duedate) < DATE '2025-10-17', false) AS expedited
    FROM {sequenced_orders}
    GROUP BY ALL
)
SELECT order_id, item_id, expedited, old_due_date, new_due_date, (new_due_date - old_due_date)::INTEGER AS shift_days
FROM compared JOIN requests USING (order_id, item_id)
WHERE old_due_date IS DISTINCT FROM new_due_date
