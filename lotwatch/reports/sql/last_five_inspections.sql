SELECT item_key, row_number() OVER (PARTITION BY item_key ORDER BY $newest_first) AS position,
       seq, id, inspection_date, results, reject_code
FROM ($inspections) QUALIFY position <= 5
