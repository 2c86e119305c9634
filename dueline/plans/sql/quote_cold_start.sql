WITH queued AS (
    SELECT *, 0 AS run, DATE '2025-10-17' AS today,
           CASE WHEN ccr_code IS NOT NULL THEN coalesce(sum(orderload_on_ccr) OVER ahead, 0) END AS fol_on_ccr
    FROM {bom_loads}
    WINDOW ahead AS (
        PARTITION BY ccr_code ORDER BY row_no, route_id, ccr_id, orderload_on_ccr NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (run, plant_code) FROM {quotes_of_queues}
