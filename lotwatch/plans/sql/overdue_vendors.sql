WITH gaps AS (
  SELECT vendor,
         coalesce(lag(inspection_date) OVER timeline, audit_day) - inspection_date AS gap_days,
         inspection_date AS gap_start_date,
         max(inspection_date) OVER timeline AS latest_date,
         row_number() OVER timeline AS "count"
  FROM (SELECT *, $as_of AS audit_day FROM ($activity_history))
  WHERE vendor IS NOT NULL AND inspection_date IS NOT NULL
  WINDOW timeline AS (PARTITION BY vendor ORDER BY $newest_first)
)
SELECT * FROM gaps WHERE gap_days > 90
QUALIFY "count" = min("count") OVER (PARTITION BY vendor) AND "count" < 5
