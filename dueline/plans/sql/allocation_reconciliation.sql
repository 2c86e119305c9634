WITH pending AS (
    SELECT order_id, item_id, sum(pending_ccr_qty) AS pending_qty, count(*) AS ordered FROM {order_data} GROUP BY ALL
),
allocated AS (
    SELECT order_id, item_code AS item_id, sum(order_remaining) AS remaining_qty, count(*) AS batch_rows
    FROM {order_allocation}
    GROUP BY ALL
)
SELECT order_id, item_id, pending_qty, remaining_qty, coalesce(batch_rows, 0) AS batches,
       CASE WHEN batch_rows IS NULL THEN 'no_allocation'
            WHEN ordered IS NULL THEN 'no_order'
            WHEN pending_qty + remaining_qty IS NULL THEN 'unknown_qty'
            WHEN remaining_qty - pending_qty > 1e-6 THEN 'over'
            WHEN pending_qty - remaining_qty > 1e-6 THEN 'under' END AS status
FROM pending FULL JOIN allocated USING (order_id, item_id)
WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND status IS NOT NULL
