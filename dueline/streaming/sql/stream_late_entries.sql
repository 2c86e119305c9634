WITH lagged AS (
    SELECT *, epoch_us(max(entry_timestamp) OVER (ORDER BY row_no)) - epoch_us(entry_timestamp) AS lag_micros
    FROM {sequenced_orders}
)
SELECT plant_id, entry_timestamp::DATE AS entry_day, count(*) AS row_count,
       count(*) FILTER (lag_micros > 86400000000) AS late_rows, max(lag_micros) // 1000000 AS max_lag_seconds
FROM lagged
GROUP BY ALL
