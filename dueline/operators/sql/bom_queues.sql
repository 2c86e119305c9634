-- The queues of the ordinary run with the bill of materials active.
WITH waiting AS (
    SELECT *, 0 AS run, DATE '2025-10-17' AS today, 0 AS priority
    FROM {bom_loads} LEFT JOIN {fol_data} USING (ccr_id)
)
SELECT * FROM {queues_behind_backlog}
