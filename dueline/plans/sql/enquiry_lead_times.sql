WITH buffers AS (
    SELECT org_code, item_number,
           max(procurement_buffer) AS procurement_buffer, max(production_buffer) AS production_buffer
    FROM {item_master_plant}
    GROUP BY ALL
),
resources AS (
    SELECT ccr_id, plant_code, coalesce(longest, backlog_minutes) AS queued
    FROM {opening_minutes}
    JOIN {master_plant} USING (plant_id)
    LEFT JOIN (SELECT ccr_id, max(fol_on_ccr) AS longest FROM {bom_queues} GROUP BY ccr_id) USING (ccr_id)
),
maxima AS (
    SELECT plant_code, item_code AS item_id, DATE '2025-10-17' AS today,
           max(100 / touch_time_in_mins) AS max_orderload_on_ccr,
           max(100 / touch_time_in_mins + queued) AS max_fol_on_ccr,
           max(residual_buffer) AS residual_buffer,
           first(ccr_id ORDER BY 100 / touch_time_in_mins + queued DESC, ccr_id) AS bottleneck_ccr_id
    FROM {item_touch_times}
    JOIN resources USING (ccr_id)
    JOIN buffers ON org_code = plant_code AND item_number = item_code
    WHERE touch_time_in_mins > 0
    GROUP BY plant_code, item_code
)
SELECT plant_code AS org_code, item_id AS item_number, bottleneck_ccr_id, fol_duedate, buffer_duedate,
       greatest(fol_duedate, buffer_duedate) AS earliest_date
FROM {computed_dates}
