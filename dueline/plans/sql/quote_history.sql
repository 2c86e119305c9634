WITH weekly AS (SELECT *, unnest([0, 1, 2, 3]) AS run, 0 AS priority FROM {bom_loads}),
run_loads AS (
    SELECT *, DATE '2025-09-26' + 7 * run AS today FROM weekly WHERE run = 3 OR entry_timestamp < today
),
promises AS (
    SELECT *, run - row_number() OVER (PARTITION BY order_id, item_id, due_date ORDER BY run) AS stretch
    FROM (SELECT DISTINCT run, order_id, item_id, due_date FROM {quotes_of_loads})
)
SELECT order_id, item_id,
       (row_number() OVER (PARTITION BY order_id, item_id ORDER BY min(run)))::INTEGER AS version_no,
       due_date,
       DATE '2025-09-26' + 7 * min(run) AS valid_from,
       CASE WHEN max(run) < 3 THEN DATE '2025-09-26' + 7 * (max(run) + 1) END AS valid_to
FROM promises
GROUP BY order_id, item_id, due_date, stretch
