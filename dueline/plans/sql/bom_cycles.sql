WITH RECURSIVE links AS MATERIALIZED {bom_links},
reaches AS (
    SELECT order_id, parent_code AS source, item_code AS target FROM links
    UNION
    SELECT r.order_id, r.source, l.item_code
    FROM reaches r JOIN links l ON l.order_id = r.order_id AND l.parent_code = r.target
)
SELECT there.order_id, there.source AS item_code, min(there.target) AS cycle_id, count(*)::INTEGER AS cycle_size
FROM reaches there
JOIN reaches back ON back.order_id = there.order_id AND back.source = there.target AND back.target = there.source
GROUP BY ALL
