SELECT d.order_id, d.item_id, c.ccr_code, d.route_id, r.ccr_id
FROM {order_data} d
JOIN {route_details} r ON r.route_id = d.route_id
JOIN {master_ccr} c ON c.ccr_id = r.ccr_id
