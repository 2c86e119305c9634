-- The quotes for the rows of `queued`, with their run and plant.
WITH maxima AS (SELECT * FROM {line_maxima} WHERE ccr_code_with_max_fol IS NOT NULL),
buffers AS {item_master_plant}
SELECT run, plant_code, order_id, item_id, cr_duedate, seq, residual_buffer, procurement_buffer, production_buffer,
       ccr_code_with_max_fol, fol_duedate, buffer_duedate,
       max(greatest(cr_duedate, fol_duedate, buffer_duedate)) OVER (PARTITION BY run, order_id, item_id) AS due_date
FROM {computed_dates}
