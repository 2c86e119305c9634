WITH limits AS (
    SELECT ccr_id, unnest(['schedule', 'fol']) AS horizon, unnest([schedule_horizon, fol_horizon]) AS limit_days
    FROM {master_ccr}
)
SELECT ccr_id, horizon, limit_days, row_no, order_id, fol_on_ccr
FROM {bom_queues} JOIN limits USING (ccr_id)
WHERE fol_on_ccr > limit_days * 1440
QUALIFY row_number() OVER (PARTITION BY ccr_id, horizon ORDER BY place) = 1
