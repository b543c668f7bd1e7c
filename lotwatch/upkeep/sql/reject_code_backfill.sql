WITH stored AS (SELECT * FROM inspection_history),
filled AS (
  SELECT h.seq, h.id, count(DISTINCT r.defect_code) AS codes,
         CASE WHEN bool_or(r.defect_code = 'Functional') THEN 'Functional'
              ELSE min(r.defect_code) END AS reject_code,
         h.item_number || coalesce(h.vendor, 'None') AS item_key
  FROM ($inspected_rows) h
  LEFT JOIN inspection_status e ON e.inspection_number = h.id
  LEFT JOIN ($clean_ncmr) r ON r.ncmr_number = e.ncmr_number
  WHERE h.results = 'R' AND h.branch = 0 AND h.reject_code IS NULL
  GROUP BY h.seq, h.id, h.item_number, h.vendor
),
listed_before AS ($functional_rejects),
listed_after AS (
  WITH inspection_history AS (
    SELECT s.* REPLACE (coalesce(s.reject_code, f.reject_code) AS reject_code)
    FROM stored s LEFT JOIN filled f ON f.seq = s.seq)
  SELECT * FROM ($functional_rejects)
)
SELECT *, item_key IN (FROM listed_after EXCEPT FROM listed_before) AS newly_listed FROM filled
