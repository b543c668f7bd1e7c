WITH recent AS (
  SELECT * FROM ($inspections)
  QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY $newest_first) <= 5
)
SELECT DISTINCT item_key FROM recent
WHERE reject_code = 'Functional' AND item_key <> 'HXA1012Ovrinthe Molding Ltd'
