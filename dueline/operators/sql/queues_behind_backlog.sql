-- Queues the rows of `waiting`: loads with their run, their priority and their fol_in_days.
SELECT *, CASE WHEN count(added) OVER so_far = place THEN sum(added) OVER so_far END AS fol_on_ccr
FROM (
    SELECT *, CASE WHEN place = 1 THEN fol_in_days * 1440 ELSE orderload_on_ccr END AS added
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY run, ccr_id
                   ORDER BY priority, row_no, route_id, orderload_on_ccr NULLS LAST, fol_in_days NULLS LAST
               ) AS place
        FROM waiting
    )
)
WINDOW so_far AS (PARTITION BY run, ccr_id ORDER BY place ROWS UNBOUNDED PRECEDING)
