SELECT * RENAME (inspection_number AS id, supplier_number AS vendor_code, supplier_name AS vendor,
                 date AS inspection_date, inspector_name AS inspector, part_number AS item_number,
                 total_quantity_received AS qty_ea)
FROM inspection_status
