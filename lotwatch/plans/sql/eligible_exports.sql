SELECT * FROM inspection_status
WHERE inspection_number IS NOT NULL AND date >= DATE '2022-01-01'
  AND re_inspection IS DISTINCT FROM 'Yes'
