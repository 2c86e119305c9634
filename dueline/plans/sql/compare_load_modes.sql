WITH direct AS (
    SELECT DISTINCT order_id, item_id, due_date AS direct_due_date, ccr_code_with_max_fol AS direct_bottleneck
    FROM {quote_due_dates_direct}
),
bom AS (
    SELECT order_id, item_id, due_date AS bom_due_date, ccr_code_with_max_fol AS bom_bottleneck FROM {quoted_lines}
)
SELECT order_id, item_id,
       CASE WHEN bom_bottleneck IS NULL THEN 'direct_only'
            WHEN direct_bottleneck IS NULL THEN 'bom_only'
            WHEN direct_due_date IS DISTINCT FROM bom_due_date THEN 'date'
            WHEN direct_bottleneck <> bom_bottleneck THEN 'bottleneck' END AS change,
       direct_due_date, bom_due_date, direct_bottleneck, bom_bottleneck,
       (bom_due_date - direct_due_date)::INTEGER AS shift_days
FROM direct FULL JOIN bom USING (order_id, item_id)
WHERE change IS NOT NULL
