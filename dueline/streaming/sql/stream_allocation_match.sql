SELECT s.row_no, s.order_id, s.item_id, count(a.order_id) AS batches, sum(a.order_remaining) AS order_remaining,
       CASE WHEN count(a.order_id) = 0 THEN 'waiting'
            WHEN count(a.order_remaining) < count(a.order_id) THEN 'incomplete'
            ELSE 'ready' END AS status
FROM {sequenced_orders} s
LEFT JOIN {master_plant} p ON p.plant_id = s.plant_id
LEFT JOIN {order_allocation} a ON a.order_id = s.order_id AND a.item_code = s.item_id AND a.plant_code = p.plant_code
WHERE s.order_id IS NOT NULL AND s.item_id IS NOT NULL
GROUP BY s.row_no, s.order_id, s.item_id
