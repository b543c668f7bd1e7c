WITH decided AS (
  SELECT DISTINCT inspection_number, supplier_number, lot_number, date, result,
         re_inspection IS NOT DISTINCT FROM 'Yes' AS again
  FROM inspection_status
  WHERE result IN ('PASS', 'FAIL') AND inspection_number IS NOT NULL
    AND supplier_number IS NOT NULL AND lot_number IS NOT NULL AND date IS NOT NULL
)
SELECT f.inspection_number, f.supplier_number, f.lot_number, f.date AS failed_on,
       r.inspection_number AS reinspection_number, r.result AS reinspection_result,
       r.date - f.date AS days_to_reinspection
FROM decided f LEFT JOIN decided r
  ON r.again AND r.supplier_number = f.supplier_number AND r.lot_number = f.lot_number
 AND r.date - f.date BETWEEN 1 AND 90
WHERE NOT f.again AND f.result = 'FAIL'
QUALIFY row_number() OVER (
  PARTITION BY f.inspection_number, f.supplier_number, f.lot_number, f.date
  ORDER BY r.date, r.inspection_number, r.result) = 1
