SELECT item_type_id, ccr_id,
       CASE WHEN count(listed) = 0 THEN 'absent' WHEN bool_or(touch_time_in_mins = 0) THEN 'zero' ELSE 'blank' END AS gap,
       count(*) AS operations, count(DISTINCT order_id) AS orders, count(DISTINCT item_id) AS items,
       min(row_no) AS first_row_no, min(cr_duedate) AS earliest_request
FROM {operations}
LEFT JOIN (SELECT DISTINCT item_type_id, ccr_id, true AS listed FROM {map_ccr_itemtype}) USING (item_type_id, ccr_id)
WHERE item_type_id IS NOT NULL AND coalesce(touch_time_in_mins, 0) = 0
GROUP BY item_type_id, ccr_id
