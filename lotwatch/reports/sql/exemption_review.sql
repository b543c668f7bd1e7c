WITH prior AS (
  SELECT e.seq, i.inspection_date, i.results
  FROM inspection_history e LEFT JOIN ($inspections) i
    ON i.vendor = trim(e.vendor, $whitespace)
   AND i.item_number = upper(trim(e.item_number, $whitespace))
   AND i.inspection_date < e.inspection_date
  WHERE e.results IN ('G', 'W')
    AND e.vendor IS NOT NULL AND e.item_number IS NOT NULL AND e.inspection_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.seq ORDER BY i.inspection_date DESC, i.branch, i.id DESC NULLS LAST, i.seq) <= 5
)
SELECT seq, count(results) AS prior_inspections, count(*) FILTER (results = 'A') AS prior_accepts,
       max(inspection_date) AS last_inspected_on, prior_accepts = 5 AS earned
FROM prior GROUP BY seq
