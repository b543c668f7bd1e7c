WITH decided AS (
  SELECT supplier_number, upper(trim(part_number, $whitespace)) AS item_number, date,
         inspection_number, result
  FROM inspection_status
  WHERE result IN ('PASS', 'FAIL') AND re_inspection IS DISTINCT FROM 'Yes'
    AND inspection_number IS NOT NULL AND date IS NOT NULL
    AND supplier_number IS NOT NULL AND part_number IS NOT NULL
),
recent AS (
  SELECT supplier_number, item_number, date, bool_and(result = 'PASS') AS passed
  FROM (SELECT * REPLACE ($padded_item AS item_number) FROM decided)
  GROUP BY supplier_number, item_number, date, inspection_number
  QUALIFY row_number() OVER (
    PARTITION BY supplier_number, item_number ORDER BY date DESC, inspection_number DESC) <= 5
)
SELECT supplier_number, item_number, count(*) AS inspections, count(*) FILTER (passed) AS accepts,
       max(date) AS latest_date, if(accepts = 5, 'N', 'Y') AS judge
FROM recent GROUP BY supplier_number, item_number
