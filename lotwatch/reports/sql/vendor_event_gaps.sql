SELECT seq, vendor, inspection_date, row_number() OVER timeline AS position,
       lag(inspection_date, 1, $as_of) OVER timeline - inspection_date AS gap_days,
       max(inspection_date) OVER (PARTITION BY vendor) AS latest_date
FROM ($activity_history) WHERE vendor IS NOT NULL
WINDOW timeline AS (PARTITION BY vendor ORDER BY $newest_first)
