WITH days AS (
  SELECT vendor, item_number, inspection_date AS valid_from,
         if(count(*) FILTER (results = 'A') OVER (
              PARTITION BY vendor, item_number ORDER BY $newest_first
              ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) = 5, 'N', 'Y') AS judge
  FROM ($dated_inspections)
  QUALIFY row_number() OVER (
    PARTITION BY vendor, item_number, inspection_date ORDER BY $newest_first) = 1
),
changes AS (
  SELECT * FROM days QUALIFY judge IS DISTINCT FROM
    lag(judge) OVER (PARTITION BY vendor, item_number ORDER BY valid_from)
)
SELECT vendor, item_number, valid_from,
       lead(valid_from) OVER (PARTITION BY vendor, item_number ORDER BY valid_from) AS valid_to,
       judge
FROM changes
