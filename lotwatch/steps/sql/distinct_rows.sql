SELECT DISTINCT * EXCLUDE (exported_on) FROM inspection_status
