WITH failed AS (
  SELECT DISTINCT supplier_number, inspection_number, date FROM inspection_status
  WHERE result = 'FAIL' AND re_inspection IS DISTINCT FROM 'Yes'
    AND supplier_number IS NOT NULL AND inspection_number IS NOT NULL AND date IS NOT NULL
)
SELECT supplier_number, date - back::INTEGER AS period_start, count(*) AS failures,
       min(date) AS first_date, max(date) AS last_date
FROM failed, range(28) AS days(back)
WHERE isodow(period_start) = 1
GROUP BY 1, 2 HAVING failures >= 3
