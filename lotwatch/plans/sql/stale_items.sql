WITH newest AS (
  SELECT * FROM ($activity_history)
  WHERE vendor IS NOT NULL AND item_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vendor, item_number ORDER BY $newest_first) = 1
)
SELECT id, vendor, item_number, inspection_date, $as_of - inspection_date AS days_difference,
       true AS overdue, item_number || vendor AS "key"
FROM newest WHERE $as_of - inspection_date > 180
