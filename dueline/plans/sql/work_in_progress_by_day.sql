WITH spans AS (
    SELECT plant_code, due_date, least(floor(production_buffer), due_date - DATE '2025-10-17')::INTEGER AS length
    FROM {quoted_lines}
    WHERE production_buffer >= 0 AND due_date >= DATE '2025-10-17'
),
line_days AS (SELECT *, unnest(generate_series(0, length))::INTEGER AS days_left FROM spans)
SELECT plant_code, due_date - days_left AS day, count(*) AS lines_in_production,
       count(*) FILTER (days_left = length) AS lines_released, count(*) FILTER (days_left = 0) AS lines_due
FROM line_days
GROUP BY ALL
