WITH totals AS (
    SELECT ccr_id, order_id, sum(orderload_on_ccr) AS load_minutes
    FROM {bom_loads}
    WHERE orderload_on_ccr IS NOT NULL
    GROUP BY ALL
)
SELECT ccr_id,
       (row_number() OVER (PARTITION BY ccr_id ORDER BY round(load_minutes, 6) DESC, order_id))::INTEGER AS load_rank,
       order_id, load_minutes, load_minutes / nullif(sum(load_minutes) OVER (PARTITION BY ccr_id), 0) AS share
FROM totals
QUALIFY load_rank <= 10
