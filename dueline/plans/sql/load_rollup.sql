SELECT CASE grouping(c.plant_id, c.dept_id, c.ccr_group_id)
           WHEN 0 THEN 'group' WHEN 1 THEN 'dept' WHEN 3 THEN 'plant' ELSE 'total' END AS level,
       c.plant_id, c.dept_id, c.ccr_group_id,
       coalesce(sum(orderload_on_ccr_due_to_fg), 0) AS fg_minutes,
       coalesce(sum(orderload_on_ccr_due_to_sfg), 0) AS sfg_minutes,
       count(DISTINCT order_id) AS orders
FROM {bom_loads} JOIN {master_ccr} c USING (ccr_id)
GROUP BY ROLLUP (c.plant_id, c.dept_id, c.ccr_group_id)
HAVING count(*) > 0
