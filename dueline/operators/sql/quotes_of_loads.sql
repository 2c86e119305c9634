-- The quotes for the rows of `run_loads`: loads with their run, its today and their priority.
WITH waiting AS (SELECT * FROM run_loads LEFT JOIN {fol_data} USING (ccr_id)),
queued AS {queues_behind_backlog}
SELECT * FROM {quotes_of_queues}
