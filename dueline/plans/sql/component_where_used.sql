SELECT item_code AS component, finished_good, min(depth) AS min_depth, count(*) AS orders
FROM {bom_descendants}
WHERE item_code <> finished_good
GROUP BY ALL
