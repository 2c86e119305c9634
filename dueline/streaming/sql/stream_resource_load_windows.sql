SELECT ccr_id, time_bucket(INTERVAL 6 HOUR, entry_timestamp) - to_hours(hours_earlier) AS window_start,
       count(*) AS load_rows, count(*) - count(orderload_on_ccr) AS unknown_rows,
       coalesce(sum(orderload_on_ccr), 0) AS load_minutes
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_earlier FROM {direct_loads} WHERE entry_timestamp IS NOT NULL)
GROUP BY ALL
