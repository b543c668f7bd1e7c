WITH recent AS (
  SELECT * FROM ($inspected_history)
  QUALIFY row_number() OVER (PARTITION BY product_family_key ORDER BY $newest_first) <= 5
)
SELECT product_family_key, CASE WHEN count(*) = 5 THEN 'N' ELSE 'Y' END AS judge
FROM recent WHERE results = 'A' GROUP BY product_family_key
