WITH RECURSIVE item_days AS MATERIALIZED (
    SELECT item_number AS item_code, max(production_buffer) AS days
    FROM {item_master_plant}
    WHERE production_buffer > 0
    GROUP BY ALL
),
links AS MATERIALIZED (SELECT * FROM {bom_links} LEFT JOIN item_days USING (item_code)),
chains AS (
    SELECT order_id, item_id, item_id AS tip, [item_id] AS visited, coalesce(days, 0) AS total, false AS repeats
    FROM {finished_goods} LEFT JOIN item_days ON item_code = item_id
    UNION ALL
    SELECT c.order_id, c.item_id, l.item_code, list_append(c.visited, l.item_code),
           c.total + coalesce(l.days, 0), list_contains(c.visited, l.item_code)
    FROM chains c JOIN links l ON l.order_id = c.order_id AND l.parent_code = c.tip
    WHERE NOT c.repeats
)
SELECT order_id, item_id, min(total) AS own_days,
       CASE WHEN NOT bool_or(repeats) THEN max(total) END AS cumulative_days,
       CASE WHEN NOT bool_or(repeats) THEN max(len(visited) - 1)::INTEGER END AS depth,
       bool_or(repeats) AS has_cycle
FROM chains
GROUP BY order_id, item_id
