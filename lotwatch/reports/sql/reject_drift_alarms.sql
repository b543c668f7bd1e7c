WITH RECURSIVE days AS MATERIALIZED (
  SELECT vendor, inspection_date, sum(if(results = 'R', 4, -1))::BIGINT AS change,
         row_number() OVER (PARTITION BY vendor ORDER BY inspection_date) AS n
  FROM ($dated_inspections) GROUP BY vendor, inspection_date
),
scored AS (
  SELECT vendor, inspection_date, n, greatest(change, 0) AS score FROM days WHERE n = 1
  UNION ALL
  SELECT d.vendor, d.inspection_date, d.n, greatest(if(score >= 15, 0, score) + change, 0)
  FROM scored s JOIN days d ON d.vendor = s.vendor AND d.n = s.n + 1
)
SELECT vendor, inspection_date AS alarm_date, score,
       row_number() OVER (PARTITION BY vendor ORDER BY n) AS alarm_number
FROM scored WHERE score >= 15
