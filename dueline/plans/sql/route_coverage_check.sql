WITH parents AS (
    SELECT order_id, item_code, bool_and(ccr_code IS NOT NULL) AS all_coded,
           list_sort(list_distinct(list(ccr_code))) AS parent_ccrs
    FROM {operations}
    WHERE item_code IS NOT NULL
    GROUP BY ALL
),
components AS (
    SELECT order_id, list_sort(list_distinct(list(ccr_code))) AS codes
    FROM {component_allocation} JOIN {item_touch_times} USING (item_code)
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(codes, []) AS component_ccrs,
           [code FOR code IN parent_ccrs IF NOT list_contains(coalesce(codes, []), code)] AS missing_ccrs
    FROM parents LEFT JOIN components USING (order_id)
)
SELECT order_id, item_code, parent_ccrs, component_ccrs, missing_ccrs,
       all_coded AND len(component_ccrs) > 0 AND len(missing_ccrs) = 0 AS is_valid
FROM compared
