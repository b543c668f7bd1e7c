SELECT ncmr_number, disposition_type, defect_code, count(*) AS row_count,
       ncmr_number || ',' || disposition_type || ',' || defect_code AS joined
FROM ncmr_reports GROUP BY ncmr_number, disposition_type, defect_code
