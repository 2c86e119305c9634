SELECT CASE WHEN is_valid THEN 'valid' ELSE 'mismatch' END AS side,
       row_no, order_id, item_id, ccr_id, ccr_code, orderload_on_ccr,
       CASE WHEN NOT is_valid THEN 'Parent Child route mismatch' END AS remarks
FROM {bom_loads} JOIN (SELECT DISTINCT order_id, is_valid FROM {route_coverage_check}) USING (order_id)
