SELECT order_id, item_code, min(depth) AS bom_level, first(finished_good ORDER BY depth, finished_good) AS finished_good
FROM {component_allocation} LEFT JOIN {bom_descendants} USING (order_id, item_code)
WHERE order_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY order_id, item_code
