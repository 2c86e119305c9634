WITH run_loads AS (SELECT *, 0 AS run, DATE '2025-10-17' AS today, 0 AS priority FROM {direct_loads})
SELECT * EXCLUDE (run, plant_code) FROM {quotes_of_loads}
