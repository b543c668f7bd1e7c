SELECT * FROM ($inspections) WHERE vendor IS NOT NULL AND inspection_date IS NOT NULL
