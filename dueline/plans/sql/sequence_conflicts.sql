SELECT row_no, plant_id, order_id, item_id, seq,
       row_number() OVER (PARTITION BY plant_id ORDER BY row_no) AS file_rank,
       row_number() OVER (PARTITION BY plant_id ORDER BY seq, row_no) AS seq_rank,
       max(seq) OVER (
           PARTITION BY plant_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS highest_seq_ahead
FROM {sequenced_orders}
WHERE seq IS NOT NULL
QUALIFY seq < highest_seq_ahead
