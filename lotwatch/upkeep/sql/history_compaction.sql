SELECT *, year(inspection_date)::INTEGER AS inspection_year FROM inspection_history
QUALIFY NOT coalesce(results IN ('A', 'R'), false) OR seq = max(seq) OVER (
  PARTITION BY id, po_number, lot_number, vendor_code, vendor, factory, division, inspection_date,
               inspector, manufacture_date, item_number, qty_ea, results, reject_code,
               reject_description, created, path, shipping_destination)
