WITH newest AS (
  SELECT inspection_number AS id, if(result = 'PASS', 'A', 'R') AS export_results, exported_on
  FROM inspection_status WHERE result IN ('PASS', 'FAIL')
  QUALIFY row_number() OVER (PARTITION BY inspection_number ORDER BY exported_on DESC, result) = 1
)
SELECT id, seq AS history_seq, results AS history_results, export_results, exported_on
FROM ($inspections) JOIN newest USING (id)
WHERE branch = 0 AND results <> export_results
