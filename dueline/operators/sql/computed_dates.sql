-- The rows of `maxima` with each matching row of buffers, and the two dates that follow from it.
SELECT *,
       CASE WHEN queue_days BETWEEN DATE '0001-01-01' - today AND DATE '9999-12-31' - today
            THEN today + try_cast(queue_days AS INTEGER) END AS fol_duedate,
       CASE WHEN buffer_days BETWEEN DATE '0001-01-01' - today AND DATE '9999-12-31' - today
            THEN today + try_cast(buffer_days AS INTEGER) END AS buffer_duedate
FROM (
    SELECT m.*, b.procurement_buffer, b.production_buffer,
           floor(max_orderload_on_ccr / 1440 + max_fol_on_ccr / 1440
                 + residual_buffer * production_buffer + 1 + 1e-9) AS queue_days,
           floor(procurement_buffer + production_buffer + 1e-9) AS buffer_days
    FROM maxima m
    LEFT JOIN buffers b ON b.org_code = m.plant_code AND b.item_number = m.item_id
)
