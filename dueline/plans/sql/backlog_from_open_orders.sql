WITH steps AS (
    SELECT r.ccr_id, (d.order_id, d.item_id) AS line, d.pending_ccr_qty / nullif(t.touch_time_in_mins, 0) AS minutes
    FROM {order_data} d
    ANTI JOIN {sequenced_orders} s ON s.order_id = d.order_id AND s.item_id = d.item_id
    JOIN {route_details} r ON r.route_id = d.route_id
    LEFT JOIN {master_item} i ON i.item_code = d.item_id
    LEFT JOIN {map_ccr_itemtype} t ON t.item_type_id = i.item_type_id AND t.ccr_id = r.ccr_id
    WHERE d.order_id NOTNULL AND d.item_id NOTNULL
), rebuilt AS (
    SELECT ccr_id, count(DISTINCT line) AS open_lines, count(DISTINCT line) FILTER (minutes ISNULL) AS unknown_lines,
           coalesce(sum(minutes), 0) / 1440 AS fol_in_days
    FROM {master_ccr} LEFT JOIN steps USING (ccr_id)
    GROUP BY ccr_id
)
SELECT *, fol_in_days - coalesce(stated_fol_in_days, 0) > 1e-6 AS understated
FROM rebuilt LEFT JOIN (SELECT ccr_id, max(fol_in_days) AS stated_fol_in_days FROM {fol_data} GROUP BY ccr_id) USING (ccr_id)
