WITH run_loads AS (
    SELECT *, 0 AS run, DATE '2025-10-17' AS today, 0 AS priority
    FROM {bom_loads}
    WHERE order_id IN (SELECT order_id FROM {route_coverage_check} WHERE is_valid)
)
SELECT * EXCLUDE (run, plant_code) FROM {quotes_of_loads}
