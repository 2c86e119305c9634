WITH opening AS (
    SELECT ccr_id, max(fol_in_days) AS days, true AS is_stored FROM {fol_data} WHERE ccr_id IS NOT NULL GROUP BY ccr_id
),
closing AS (SELECT ccr_id, first(fol_on_ccr ORDER BY place DESC) AS minutes FROM {bom_queues} GROUP BY ccr_id)
SELECT ccr_id, days AS previous_fol_in_days,
       CASE WHEN minutes IS NULL THEN days ELSE greatest(minutes / 1440 - 1, 0) END AS fol_in_days,
       CASE WHEN minutes IS NOT NULL THEN 'updated' WHEN is_stored THEN 'kept' ELSE 'inserted' END AS action
FROM opening FULL JOIN closing USING (ccr_id)
