WITH inspected AS ($inspected_rows), kept AS ($inspections),
replaced AS (
  SELECT r, k, 'qim' AS source FROM inspected r JOIN kept k ON r.id IS NOT DISTINCT FROM k.id
  WHERE r.branch = 0 AND k.branch = 0
  UNION ALL
  SELECT r, k, 'offline' FROM inspected r JOIN kept k
    ON (r.lot_number, r.vendor, r.item_number, r.inspector, r.inspection_date) IS NOT DISTINCT FROM
       (k.lot_number, k.vendor, k.item_number, k.inspector, k.inspection_date)
  WHERE r.branch = 1 AND k.branch = 1
)
SELECT r.seq AS seq, k.seq AS kept_seq, source, r.results <> k.results AS results_differ,
       r.inspection_date - k.inspection_date AS days_later
FROM replaced WHERE r.seq <> k.seq
