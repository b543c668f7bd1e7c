SELECT seq, id, vendor, item_number, inspection_date, results, reject_code, branch
FROM ($inspections)
UNION ALL
SELECT seq, id, vendor, item_number, inspection_date, results, reject_code, 2
FROM inspection_history WHERE results IN ('G', 'W')
