-- Each finished good with every item that one or more links lead to, and the fewest such links.
WITH RECURSIVE links AS MATERIALIZED {bom_links},
chains AS (
    SELECT order_id, item_id AS finished_good, item_id AS item_code, []::VARCHAR[] AS visited
    FROM {finished_goods}
    UNION ALL
    SELECT c.order_id, c.finished_good, l.item_code, list_append(c.visited, l.item_code)
    FROM chains c
    JOIN links l ON l.order_id = c.order_id AND l.parent_code = c.item_code
    WHERE NOT list_contains(c.visited, l.item_code)
)
SELECT order_id, finished_good, item_code, min(len(visited))::INTEGER AS depth
FROM chains
WHERE len(visited) > 0
GROUP BY ALL
