WITH RECURSIVE lots AS (
  SELECT vendor_code, lot_number, nullif(trim(po_number, $whitespace), '') AS po,
         bool_or(results = 'R' AND reject_code = 'Functional') AS is_source
  FROM inspection_history WHERE vendor_code IS NOT NULL AND regexp_matches(lot_number, '[0-9]')
  GROUP BY 1, 2, 3
),
traced(vendor_code, lot_number, hops, source_lot) USING KEY (vendor_code, lot_number) AS (
  SELECT DISTINCT vendor_code, lot_number, 0, lot_number FROM lots WHERE is_source
  UNION ALL
  SELECT b.vendor_code, b.lot_number, t.hops + 1, min(t.source_lot)
  FROM traced t
  JOIN lots a ON a.vendor_code = t.vendor_code AND a.lot_number = t.lot_number
  JOIN lots b ON b.vendor_code = a.vendor_code AND b.po = a.po
  ANTI JOIN recurring.traced seen
    ON seen.vendor_code = b.vendor_code AND seen.lot_number = b.lot_number
  GROUP BY b.vendor_code, b.lot_number, t.hops
)
SELECT * FROM traced
