SELECT order_id, count(*) AS lines, count(due_date) AS dated_lines,
       min(due_date) AS first_due_date, max(due_date) AS last_due_date,
       first(item_id ORDER BY due_date DESC, item_id) FILTER (due_date IS NOT NULL) AS holding_item,
       CASE WHEN count(due_date) = count(*) THEN max(due_date) END AS ship_complete_date
FROM (SELECT DISTINCT order_id, item_id FROM {sequenced_orders} WHERE order_id IS NOT NULL AND item_id IS NOT NULL)
LEFT JOIN {quoted_lines} USING (order_id, item_id)
GROUP BY order_id
