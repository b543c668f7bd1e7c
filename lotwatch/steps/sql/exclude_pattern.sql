SELECT * FROM inspection_status
WHERE inspector_name IS NULL OR NOT regexp_matches(inspector_name, 'Quorvane|Teskally|Brimmoch')
