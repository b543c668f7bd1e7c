WITH numbers AS (
  SELECT inspection_number, min(exported_on) AS first_exported_on, min(date) AS inspection_date
  FROM ($eligible_exports) GROUP BY inspection_number
),
marked AS (
  SELECT *, (SELECT greatest(93995, max(e.inspection_number)) FROM numbers e
             WHERE e.first_exported_on < n.first_exported_on) AS mark
  FROM numbers n
)
SELECT inspection_number, first_exported_on, mark, inspection_date,
       first_exported_on - inspection_date AS days_late
FROM marked
WHERE inspection_number <= mark AND NOT EXISTS (
  SELECT 1 FROM inspection_history WHERE id = inspection_number AND starts_with(path, 'QIM'))
