WITH counted AS (
  SELECT DISTINCT inspection_number, date, replace(division, 'Division ', '') AS division, result
  FROM inspection_status
  WHERE inspection_number IS NOT NULL AND result IN ('PASS', 'FAIL') AND exported_on - date <= 28
)
SELECT date_trunc('week', date)::DATE AS week_start, division,
       count(*) FILTER (result = 'PASS') AS passes, count(*) FILTER (result = 'FAIL') AS failures,
       failures / count(*) AS failure_rate
FROM counted GROUP BY 1, 2
