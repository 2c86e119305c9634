WITH items AS (SELECT item_code AS item_id, count(item_type_id) AS types FROM {master_item} GROUP BY ALL)
SELECT row_no, order_id, item_id,
       CASE WHEN item_id IS NULL THEN 'null_item'
            WHEN types IS NULL THEN 'unknown_item'
            WHEN types = 0 THEN 'no_item_type'
            ELSE 'no_resource' END AS reason,
       count(*) AS operations
FROM {operations} o LEFT JOIN items USING (item_id)
WHERE NOT EXISTS (SELECT 1 FROM {item_touch_times} t WHERE t.item_code = o.item_id)
GROUP BY ALL
