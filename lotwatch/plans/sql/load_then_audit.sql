WITH grown AS (
  SELECT * FROM inspection_history
  UNION ALL BY NAME
  SELECT (SELECT coalesce(max(seq), 0) FROM inspection_history) + row_number() OVER (
           ORDER BY id NULLS FIRST, inspection_date NULLS FIRST, results NULLS FIRST,
                    reject_code NULLS FIRST, vendor NULLS FIRST, item_number NULLS FIRST,
                    lot_number NULLS FIRST, inspector NULLS FIRST, path NULLS FIRST) AS seq, *
  FROM ($new_inspections)
)
SELECT * FROM (WITH inspection_history AS (SELECT * FROM grown) SELECT * FROM ($audit_status))
