WITH spelled AS (
  SELECT lower(regexp_replace(vendor, '[^A-Za-z0-9]', '', 'g')) AS name, count(*) AS n,
         list(DISTINCT vendor_code) AS codes
  FROM inspection_history GROUP BY 1 HAVING length(name) >= 8
)
SELECT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
       list_has_any(a.codes, b.codes) AS share_code
FROM spelled a JOIN spelled b
  ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
 AND levenshtein(a.name, b.name) = 1
