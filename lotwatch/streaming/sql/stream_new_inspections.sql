WITH records AS (
  SELECT $exported_record_columns
  FROM ($fresh_exports) LEFT JOIN ($clean_ncmr) USING (ncmr_number)
)
$tidy_records
