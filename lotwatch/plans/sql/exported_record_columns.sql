inspection_number AS id, po_number, lot_number, supplier_number AS vendor_code,
supplier_name AS vendor, NULL::VARCHAR AS factory, replace(division, 'Division ', '') AS division,
date AS inspection_date, inspector_name AS inspector,
try(make_date(manufacturing_year, manufacturing_month, 1)) AS manufacture_date,
part_number AS item_number, total_quantity_received AS qty_ea,
CASE result WHEN 'PASS' THEN 'A' WHEN 'FAIL' THEN 'R' END AS results,
defect_code AS reject_code, description AS reject_description, comments,
NULL::TIMESTAMP AS created, NULL::VARCHAR AS created_by,
NULL::TIMESTAMP AS modified, NULL::VARCHAR AS modified_by,
'QIM' AS path, shipping_destination, current_phase
