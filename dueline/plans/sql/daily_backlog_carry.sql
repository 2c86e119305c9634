WITH RECURSIVE entered AS (
    SELECT ccr_id, entry_timestamp::DATE AS day, sum(orderload_on_ccr) AS added_minutes
    FROM {bom_loads}
    WHERE entry_timestamp IS NOT NULL AND orderload_on_ccr IS NOT NULL
    GROUP BY ALL
),
days AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY ccr_id ORDER BY day) AS day_no FROM entered),
carried AS (
    SELECT ccr_id, day_no, day, backlog_minutes AS opening_minutes, added_minutes
    FROM days JOIN {opening_minutes} USING (ccr_id)
    WHERE day_no = 1
    UNION ALL
    SELECT d.ccr_id, d.day_no, d.day,
           greatest(c.opening_minutes + c.added_minutes - 1440 * (d.day - c.day), 0), d.added_minutes
    FROM carried c JOIN days d ON d.ccr_id = c.ccr_id AND d.day_no = c.day_no + 1
)
SELECT ccr_id, day, opening_minutes, added_minutes, opening_minutes + added_minutes AS closing_minutes FROM carried
