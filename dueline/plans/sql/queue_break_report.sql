WITH queued AS MATERIALIZED {bom_queues}
SELECT ccr_id, min(place) AS position,
       first(row_no ORDER BY place) AS row_no,
       first(order_id ORDER BY place) AS order_id,
       first(item_id ORDER BY place) AS item_id,
       CASE WHEN min(place) = 1 THEN 'no_backlog' ELSE 'null_load' END AS cause,
       count(*) AS blank_rows,
       count(DISTINCT (order_id, item_id)) FILTER (item_id IS NOT NULL) AS affected_lines,
       count(DISTINCT (order_id, item_id)) FILTER (item_id IS NOT NULL AND max_fol_on_ccr IS NULL) AS lost_lines
FROM queued LEFT JOIN {line_maxima} USING (order_id, item_id)
WHERE fol_on_ccr IS NULL
GROUP BY ccr_id
