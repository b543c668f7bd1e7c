SELECT inspection_number, date, supplier_number, part_number, result, ncmr_number,
       min(exported_on) OVER (PARTITION BY inspection_number) AS first_exported_on,
       exported_on AS last_exported_on
FROM inspection_status
WHERE inspection_number IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY inspection_number
  ORDER BY exported_on DESC, result NULLS LAST, date NULLS LAST, supplier_number NULLS LAST,
           part_number NULLS LAST, ncmr_number NULLS LAST) = 1
