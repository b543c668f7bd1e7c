SELECT seq, id, po_number, lot_number, vendor_code, vendor, division, inspection_date, inspector,
       item_number, results, reject_code, path, branch, product_family, item_key,
       coalesce(product_family, 'nan') || coalesce(vendor, 'None') AS product_family_key
FROM ($inspections) LEFT JOIN ($product_family_dim) ON item_number = material_number
