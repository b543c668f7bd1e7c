WITH failures AS (
  SELECT DISTINCT inspection_number, date AS failed_on, ncmr_number FROM inspection_status
  WHERE result = 'FAIL' AND inspection_number IS NOT NULL AND date IS NOT NULL
)
SELECT f.*, opened_on, defect_code
FROM failures f LEFT JOIN (SELECT DISTINCT ncmr_number, opened_on, defect_code FROM ncmr_reports) r
  ON f.ncmr_number = r.ncmr_number AND opened_on - failed_on BETWEEN 0 AND 30
