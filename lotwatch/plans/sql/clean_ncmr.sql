WITH standard AS (
  SELECT ncmr_number, description, $standard_defect_code AS defect_code,
         $standard_disposition AS disposition_type, current_phase
  FROM ncmr_reports WHERE current_phase IN $usable_phases
)
SELECT *, ncmr_number || ',' || disposition_type || ',' || defect_code AS comments FROM standard
