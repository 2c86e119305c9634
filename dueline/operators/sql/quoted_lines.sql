-- Each line of the ordinary run with the bill of materials active, once.
WITH queued AS {bom_queues}
SELECT order_id, item_id, plant_code, cr_duedate, ccr_code_with_max_fol, due_date,
       max(fol_duedate) AS fol_duedate,
       max(production_buffer) AS production_buffer,
       bool_or(procurement_buffer + production_buffer IS NULL) AS lacks_buffer
FROM {quotes_of_queues}
GROUP BY ALL
