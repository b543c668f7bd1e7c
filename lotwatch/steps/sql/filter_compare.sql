SELECT seq, id, vendor, item_number, inspection_date, results FROM ($inspections)
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY $newest_first) <= 5
    AND reject_code = 'Functional'
