-- Every resource with its largest opening backlog.
SELECT c.*, coalesce(f.days * 1440, 0) AS backlog_minutes
FROM {master_ccr} c
LEFT JOIN (SELECT ccr_id, max(fol_in_days) AS days FROM {fol_data} GROUP BY ccr_id) f USING (ccr_id)
