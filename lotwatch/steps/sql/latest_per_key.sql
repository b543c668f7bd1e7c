SELECT seq, id, vendor, item_number, inspection_date, results FROM ($activity_history)
WHERE vendor IS NOT NULL AND item_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor, item_number ORDER BY $newest_first) = 1
