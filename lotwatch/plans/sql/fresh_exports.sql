SELECT DISTINCT * EXCLUDE (exported_on) FROM ($eligible_exports)
WHERE inspection_number > 93995 AND inspection_number NOT IN ($loaded_ids)
  AND NOT $has_impossible_date
