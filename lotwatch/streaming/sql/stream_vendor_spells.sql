WITH days AS (
  SELECT trim(h.vendor, $whitespace) AS vendor, inspection_date, count(*) AS n
  FROM inspection_history h
  WHERE results IN ('A', 'R', 'G', 'W') AND h.vendor IS NOT NULL AND inspection_date IS NOT NULL
  GROUP BY 1, 2
),
gaps AS (
  SELECT *, inspection_date
            - lag(inspection_date) OVER (PARTITION BY vendor ORDER BY inspection_date) AS gap
  FROM days
),
spells AS (
  SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY vendor ORDER BY inspection_date) AS spell
  FROM gaps
)
SELECT vendor, min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       sum(n)::BIGINT AS row_count
FROM spells GROUP BY vendor, spell
