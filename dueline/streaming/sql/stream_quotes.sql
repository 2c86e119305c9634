WITH maxima AS (
    SELECT row_no, order_id, item_id, cr_duedate, plant_code, today,
           first(ccr_id ORDER BY fol_on_ccr DESC NULLS LAST, ccr_id) AS bottleneck_ccr_id,
           max(orderload_on_ccr) AS max_orderload_on_ccr,
           max(fol_on_ccr) AS max_fol_on_ccr,
           max(residual_buffer) AS residual_buffer
    FROM {bom_queues}
    WHERE item_id IS NOT NULL
    GROUP BY ALL
),
buffers AS {item_master_plant}
SELECT row_no, order_id, item_id, bottleneck_ccr_id, max_fol_on_ccr,
       max(fol_duedate) AS fol_duedate, max(buffer_duedate) AS buffer_duedate,
       max(greatest(cr_duedate, fol_duedate, buffer_duedate)) AS due_date
FROM {computed_dates}
WHERE max_fol_on_ccr IS NOT NULL
GROUP BY row_no, order_id, item_id, bottleneck_ccr_id, max_fol_on_ccr
