SELECT result, count(*) AS row_count,
       CASE result WHEN 'PASS' THEN 'A' WHEN 'FAIL' THEN 'R' END AS recorded
FROM inspection_status GROUP BY result
