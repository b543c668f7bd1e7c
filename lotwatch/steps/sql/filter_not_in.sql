SELECT * FROM inspection_status
WHERE re_inspection IS DISTINCT FROM 'Yes'
  AND coalesce(inspection_number NOT IN (1, 7923, 125824), true)
