WITH RECURSIVE visits AS MATERIALIZED (SELECT DISTINCT order_id, ccr_id FROM {order_routes} WHERE order_id IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.ccr_id, b.ccr_id AS other FROM visits a JOIN visits b USING (order_id)),
reaches AS (
    SELECT ccr_id, ccr_id AS other FROM {master_ccr}
    UNION
    SELECT r.ccr_id, l.other FROM reaches r JOIN links l ON l.ccr_id = r.other
),
members AS (SELECT ccr_id, min(other) AS network_id, count(*) AS resources FROM reaches GROUP BY ccr_id),
routed AS (SELECT network_id, count(DISTINCT order_id) AS n FROM members JOIN visits USING (ccr_id) GROUP BY ALL)
SELECT ccr_id, network_id, resources, coalesce(n, 0) AS orders FROM members LEFT JOIN routed USING (network_id)
