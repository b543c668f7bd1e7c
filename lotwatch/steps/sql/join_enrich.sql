SELECT inspection_number, result, e.ncmr_number, defect_code, comments
FROM ($distinct_rows) e
LEFT JOIN ($clean_ncmr) r ON e.ncmr_number IS NOT DISTINCT FROM r.ncmr_number
