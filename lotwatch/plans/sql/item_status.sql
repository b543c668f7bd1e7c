WITH recent AS (
  SELECT * FROM ($inspections)
  QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY $newest_first) <= 5
)
SELECT item_key, CASE WHEN count(*) = 5 THEN 'N' ELSE 'Y' END AS judge
FROM recent WHERE results = 'A' GROUP BY item_key
