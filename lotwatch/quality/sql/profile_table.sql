WITH declared AS (
  SELECT column_name, row_number() OVER ()::INTEGER AS position,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              ELSE lower(column_type) END AS data_type
  FROM (DESCRIBE inspection_history)
),
filled AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM inspection_history)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT declared.*, (SELECT count(*) FROM inspection_history) AS total_rows, non_null
FROM declared JOIN filled USING (column_name)
