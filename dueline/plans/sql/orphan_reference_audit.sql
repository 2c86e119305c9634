WITH pointers (table_name, column_name, target, missing_value) AS (
    SELECT 'sequenced_orders', 'item_id', 'item', item_id FROM {sequenced_orders}
    UNION ALL SELECT 'order_data', 'item_id', 'item', item_id FROM {order_data}
    UNION ALL SELECT 'order_allocation', 'item_code', 'item', item_code FROM {order_allocation}
    UNION ALL SELECT 'component_allocation', 'item_code', 'item', item_code FROM {component_allocation}
    UNION ALL SELECT 'item_master_plant', 'item_number', 'item', item_number FROM {item_master_plant}
    UNION ALL SELECT 'route_details', 'ccr_id', 'resource', ccr_id::VARCHAR FROM {route_details}
    UNION ALL SELECT 'map_ccr_itemtype', 'ccr_id', 'resource', ccr_id::VARCHAR FROM {map_ccr_itemtype}
    UNION ALL SELECT 'fol_data', 'ccr_id', 'resource', ccr_id::VARCHAR FROM {fol_data}
    UNION ALL SELECT 'sequenced_orders', 'plant_id', 'plant_id', plant_id::VARCHAR FROM {sequenced_orders}
    UNION ALL SELECT 'order_allocation', 'plant_code', 'plant_code', plant_code FROM {order_allocation}
    UNION ALL SELECT 'component_allocation', 'plant_code', 'plant_code', plant_code FROM {component_allocation}
    UNION ALL SELECT 'order_data', 'route_id', 'route', route_id::VARCHAR FROM {order_data}
    UNION ALL SELECT 'sequenced_orders', 'order_id', 'order', order_id FROM {sequenced_orders}
    UNION ALL SELECT 'order_allocation', 'order_id', 'order', order_id FROM {order_allocation}
    UNION ALL SELECT 'component_allocation', 'order_id', 'order', order_id FROM {component_allocation}
),
known (target, missing_value) AS (
    SELECT 'item', item_code FROM {master_item}
    UNION ALL SELECT 'resource', ccr_id::VARCHAR FROM {master_ccr}
    UNION ALL SELECT 'plant_id', plant_id::VARCHAR FROM {master_plant}
    UNION ALL SELECT 'plant_code', plant_code FROM {master_plant}
    UNION ALL SELECT 'route', route_id::VARCHAR FROM {route_details}
    UNION ALL SELECT 'order', order_id FROM {order_data}
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM pointers ANTI JOIN known USING (target, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
