SELECT plant_code, ccr_code_with_max_fol AS ccr_code, count(*) AS lines,
       count(*) FILTER (fol_duedate > cr_duedate) AS delayed_lines,
       coalesce(sum(fol_duedate - cr_duedate) FILTER (fol_duedate > cr_duedate), 0)::BIGINT AS delay_days,
       (rank() OVER (PARTITION BY plant_code ORDER BY count(*) DESC))::INTEGER AS plant_rank
FROM {quoted_lines}
GROUP BY plant_code, ccr_code_with_max_fol
