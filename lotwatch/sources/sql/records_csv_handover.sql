SELECT id, po_number, lot_number, vendor_code, vendor, factory, division, inspection_date,
       inspector, manufacture_date, item_number, qty_ea, results, reject_code, reject_description,
       comments, created, created_by, modified, modified_by, path, shipping_destination, visit_type
FROM offline_records
