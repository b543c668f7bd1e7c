SELECT id, po_number, lot_number, vendor_code, vendor, division, inspection_date, inspector,
       item_number, results, reject_code, path
FROM inspection_history
