-- Each sequenced row on every step of its order's routes.
SELECT s.*, r.route_id, r.ccr_id, r.ccr_code, c.residual_buffer,
       i.item_code, i.item_type_id, t.touch_time_in_mins, p.plant_code
FROM {sequenced_orders} s
JOIN {order_routes} r ON r.order_id = s.order_id
JOIN {master_ccr} c ON c.ccr_id = r.ccr_id
LEFT JOIN {master_item} i ON i.item_code = s.item_id
LEFT JOIN {map_ccr_itemtype} t ON t.item_type_id = i.item_type_id AND t.ccr_id = r.ccr_id
LEFT JOIN {master_plant} p ON p.plant_id = s.plant_id
