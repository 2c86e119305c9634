WITH decided AS (
    SELECT *, CASE WHEN due_date IS NULL THEN 'none'
                   WHEN due_date = cr_duedate THEN 'request'
                   WHEN due_date = fol_duedate THEN 'queue'
                   ELSE 'buffer' END AS driver
    FROM {quoted_lines}
)
SELECT plant_code, driver, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY plant_code) AS share,
       avg(due_date - DATE '2025-10-17') AS avg_lead_days
FROM decided
GROUP BY plant_code, driver
