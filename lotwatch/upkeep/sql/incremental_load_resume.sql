WITH eligible AS (SELECT DISTINCT * FROM ($eligible_exports)),
exports AS (
  SELECT exported_on, count(*) AS rows_read,
         (SELECT greatest(93995, max(inspection_number)) FROM eligible e
          WHERE e.exported_on < s.exported_on) AS mark_before
  FROM inspection_status s GROUP BY exported_on
)
SELECT exported_on, mark_before, greatest(mark_before, max(inspection_number)) AS mark_after,
       rows_read,
       count(*) FILTER (inspection_number > mark_before) AS rows_taken,
       count(*) FILTER (inspection_number <= mark_before) AS rows_skipped
FROM exports LEFT JOIN eligible USING (exported_on)
GROUP BY exported_on, mark_before, rows_read
