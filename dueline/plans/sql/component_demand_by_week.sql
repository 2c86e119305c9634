WITH weeks AS (SELECT order_id, date_trunc('week', min(due_date))::DATE AS week_start FROM {quoted_lines} GROUP BY ALL)
SELECT plant_code, item_code, week_start, coalesce(sum(order_remaining), 0) AS quantity,
       count(DISTINCT order_id) AS orders
FROM {component_allocation} LEFT JOIN weeks USING (order_id)
WHERE item_code IS NOT NULL
GROUP BY ALL
