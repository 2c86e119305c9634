WITH keyed (table_name, key_1, key_2, key_3, content) AS (
    SELECT 'master_item', item_code, '', '', to_json(t) FROM {master_item} t
    UNION ALL SELECT 'master_ccr', ccr_code, '', '', to_json(t) FROM {master_ccr} t
    UNION ALL SELECT 'map_ccr_itemtype', item_type_id::VARCHAR, ccr_id::VARCHAR, '', to_json(t) FROM {map_ccr_itemtype} t
    UNION ALL SELECT 'fol_data', ccr_id::VARCHAR, '', '', to_json(t) FROM {fol_data} t
    UNION ALL SELECT 'item_master_plant', org_code, item_number, '', to_json(t) FROM {item_master_plant} t
    UNION ALL SELECT 'order_data', order_id, item_id, '', to_json(t) FROM {order_data} t
    UNION ALL SELECT 'sequenced_orders', order_id, item_id, '', to_json(t)
              FROM (SELECT * EXCLUDE (row_no) FROM {sequenced_orders}) t
    UNION ALL SELECT 'order_allocation', order_id, item_code, plant_code, to_json(t) FROM {order_allocation} t
)
SELECT table_name, key_1, key_2, key_3, count(*) AS row_count, count(DISTINCT content) AS variants
FROM keyed
WHERE key_1 || key_2 || key_3 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
