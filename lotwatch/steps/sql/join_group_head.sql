SELECT seq, vendor, inspection_date, max(inspection_date) OVER (PARTITION BY vendor) AS latest_date
FROM inspection_history WHERE vendor IS NOT NULL
