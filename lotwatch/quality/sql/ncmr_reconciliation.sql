WITH cited AS (SELECT ncmr_number, count(*) AS n FROM inspection_status GROUP BY ncmr_number),
reported AS (
  SELECT ncmr_number, count(*) AS n, count(*) FILTER (current_phase IN $usable_phases) AS usable
  FROM ncmr_reports GROUP BY ncmr_number
)
SELECT ncmr_number, coalesce(cited.n, 0) AS export_rows, coalesce(reported.n, 0) AS reports,
       coalesce(usable, 0) AS usable_reports,
       CASE WHEN reported.n IS NULL THEN 'no_report' WHEN cited.n IS NULL THEN 'not_cited'
            WHEN usable = 0 THEN 'not_usable' WHEN usable > 1 THEN 'multiplies'
            ELSE 'ok' END AS state
FROM cited FULL JOIN reported USING (ncmr_number)
WHERE ncmr_number IS NOT NULL
