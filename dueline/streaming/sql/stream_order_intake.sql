WITH requests AS (
    -- The requested date is passed through the cleaning of text under another column's name.
    WITH sequenced_orders AS (SELECT * REPLACE (cr_duedate AS order_id) FROM sequenced_orders)
    SELECT row_no, order_id AS request_text FROM {sequenced_orders}
)
SELECT row_no, order_id, item_id, cr_duedate, plant_id,
       CASE WHEN order_id IS NULL OR item_id IS NULL THEN 'null_key'
            WHEN (plant_id IN (SELECT plant_id FROM {master_plant})) IS NOT TRUE THEN 'unknown_plant'
            WHEN (item_id IN (SELECT item_code FROM {master_item})) IS NOT TRUE THEN 'unknown_item'
            WHEN (order_id IN (SELECT order_id FROM {order_routes})) IS NOT TRUE THEN 'no_route'
            WHEN request_text IS NOT NULL AND cr_duedate IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS status
FROM {sequenced_orders} JOIN requests USING (row_no)
