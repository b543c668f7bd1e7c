SELECT seq, id, vendor, item_number, inspection_date, results, reject_code, path FROM ($inspections)
