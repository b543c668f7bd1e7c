WITH lives AS (
  SELECT year(min(inspection_date))::INTEGER AS cohort_year, bool_or(results = 'R') AS rejected,
         coalesce(min(inspection_date) FILTER (results = 'R'), max(inspection_date))
           - min(inspection_date) AS days
  FROM ($dated_inspections) GROUP BY vendor, item_number
),
steps AS (
  SELECT cohort_year, days, count(*) AS first_rejects,
         (SELECT count(*) FROM lives o
          WHERE o.cohort_year = l.cohort_year AND o.days >= l.days) AS at_risk
  FROM lives l WHERE rejected GROUP BY cohort_year, days
)
SELECT *, product(1 - first_rejects / at_risk) OVER (
  PARTITION BY cohort_year ORDER BY days) AS survival
FROM steps
