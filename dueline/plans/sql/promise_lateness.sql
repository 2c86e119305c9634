SELECT plant_code, date_trunc('week', cr_duedate)::DATE AS request_week,
       count(*) AS lines,
       count(*) FILTER (due_date > cr_duedate) AS late_lines,
       count(*) FILTER (due_date = cr_duedate) / count(*) AS on_time_share,
       median(due_date - cr_duedate) FILTER (due_date > cr_duedate) AS median_days_late,
       max(due_date - cr_duedate)::INTEGER AS max_days_late
FROM {quoted_lines}
WHERE cr_duedate IS NOT NULL
GROUP BY ALL
