WITH inspected AS ($inspected_rows),
survivors AS (
  SELECT * FROM inspected WHERE branch = 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY inspection_date NULLS FIRST, seq DESC) = 1
  UNION ALL
  SELECT * FROM inspected WHERE branch = 1
  QUALIFY row_number() OVER (
    PARTITION BY lot_number, vendor, item_number, inspector, inspection_date
    ORDER BY id NULLS FIRST, seq DESC) = 1
)
SELECT *, item_number || coalesce(vendor, 'None') AS item_key FROM survivors
