WITH loads AS MATERIALIZED (SELECT * FROM {bom_loads} WHERE ccr_code IS NOT NULL),
uses AS (SELECT order_id, ccr_code, plant_code, count(*) AS n FROM loads GROUP BY ALL),
parts (ccr_code, component, lost, repeated, sibling) AS (
    SELECT ccr_code, orderload_on_ccr_due_to_sfg,
           CASE WHEN n IS NULL THEN orderload_on_ccr_due_to_sfg ELSE 0 END,
           orderload_on_ccr_due_to_sfg * coalesce(n - 1, 0), 0
    FROM {component_load_totals} LEFT JOIN uses USING (order_id, ccr_code, plant_code)
    UNION ALL SELECT ccr_code, 0, 0, 0, 0 FROM uses
    UNION ALL SELECT ccr_code, 0, 0, 0, orderload_on_ccr_due_to_fg
              FROM loads ANTI JOIN {order_data} USING (order_id, item_id, route_id)
)
SELECT ccr_code, sum(component) AS component_minutes, sum(lost) AS lost_minutes,
       sum(repeated) AS repeated_minutes, sum(sibling) AS sibling_minutes
FROM parts
GROUP BY ccr_code
