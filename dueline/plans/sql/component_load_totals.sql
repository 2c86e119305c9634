SELECT order_id, ccr_code, plant_code, coalesce(sum(orderload_sfg), 0) AS orderload_on_ccr_due_to_sfg
FROM {component_loads}
WHERE order_id IS NOT NULL AND ccr_code IS NOT NULL AND plant_code IS NOT NULL
GROUP BY ALL
