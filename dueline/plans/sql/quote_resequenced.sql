WITH loads AS MATERIALIZED (SELECT *, DATE '2025-10-17' AS today FROM {bom_loads}),
run_loads AS (
    SELECT *, 'planner_seq' AS run, rank() OVER (ORDER BY seq NULLS LAST) AS priority FROM loads
    UNION ALL
    SELECT *, 'earliest_request', rank() OVER (ORDER BY cr_duedate NULLS LAST, seq NULLS LAST) FROM loads
)
SELECT run AS rule, * EXCLUDE (run, plant_code) FROM {quotes_of_loads}
