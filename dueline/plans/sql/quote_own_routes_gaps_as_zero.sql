WITH waiting AS (
    SELECT s.*, r.route_id, r.ccr_id, r.ccr_code, c.residual_buffer, p.plant_code,
           coalesce(d.pending_ccr_qty / nullif(t.touch_time_in_mins, 0), 0) AS orderload_on_ccr,
           coalesce(f.fol_in_days, 0) AS fol_in_days,
           0 AS run, DATE '2025-10-17' AS today, 0 AS priority
    FROM {sequenced_orders} s
    JOIN {order_routes} r ON r.order_id = s.order_id AND r.item_id = s.item_id
    JOIN {master_ccr} c ON c.ccr_id = r.ccr_id
    JOIN {order_data} d ON d.order_id = s.order_id AND d.item_id = s.item_id
    LEFT JOIN {master_item} i ON i.item_code = s.item_id
    LEFT JOIN {map_ccr_itemtype} t ON t.item_type_id = i.item_type_id AND t.ccr_id = r.ccr_id
    LEFT JOIN {master_plant} p ON p.plant_id = s.plant_id
    LEFT JOIN {fol_data} f ON f.ccr_id = r.ccr_id
),
queued AS {queues_behind_backlog}
SELECT * EXCLUDE (run, plant_code) FROM {quotes_of_queues}
