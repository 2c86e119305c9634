-- Each order's distinct links from a parent to a component.
SELECT DISTINCT order_id, parent_code, item_code
FROM {component_allocation}
WHERE order_id IS NOT NULL AND parent_code IS NOT NULL AND item_code IS NOT NULL
