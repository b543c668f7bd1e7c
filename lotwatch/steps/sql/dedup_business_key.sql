SELECT seq, id, vendor, item_number, inspection_date, results FROM ($inspections) WHERE branch = 1
