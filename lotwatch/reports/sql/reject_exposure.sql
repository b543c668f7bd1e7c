WITH cleaned AS (
  SELECT * REPLACE (upper(trim(item_number, $whitespace)) AS item_number) FROM inspection_history
),
rejected AS (
  SELECT DISTINCT vendor_code, item_number, inspection_date AS reject_date
  FROM cleaned WHERE results = 'R' AND reject_code = 'Functional'
)
SELECT seq, count(*) AS reject_days,
       first(reject_date ORDER BY abs(reject_date - inspection_date), reject_date)
         AS nearest_reject_date,
       shipping_destination, qty_ea
FROM cleaned JOIN rejected USING (vendor_code, item_number)
WHERE results IN ('A', 'G', 'W') AND abs(reject_date - inspection_date) <= 30
GROUP BY seq, shipping_destination, qty_ea
