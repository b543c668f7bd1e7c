WITH pending AS (
  SELECT inspection_number, trim(supplier_name, $whitespace) AS vendor,
         upper(trim(part_number, $whitespace)) AS item_number
  FROM inspection_status p
  WHERE result = 'PENDING'
    AND inspection_number IS NOT NULL AND supplier_name IS NOT NULL AND part_number IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM inspection_status d
                    WHERE d.inspection_number = p.inspection_number
                      AND d.result IN ('PASS', 'FAIL', 'CANCELLED'))
)
SELECT inspection_number, vendor, item_number,
       CASE judge WHEN 'N' THEN 'skip' WHEN 'Y' THEN 'inspect' ELSE 'first_time' END AS advice
FROM (SELECT DISTINCT * REPLACE ($padded_item AS item_number) FROM pending)
LEFT JOIN ($item_status_complete) USING (vendor, item_number)
