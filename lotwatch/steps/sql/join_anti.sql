SELECT * FROM ($distinct_rows) ANTI JOIN ($loaded_ids) ON id = inspection_number
