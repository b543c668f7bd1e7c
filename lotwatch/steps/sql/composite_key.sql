SELECT item_number, vendor, count(*) AS row_count,
       item_number || coalesce(vendor, 'None') AS item_key
FROM ($inspected_rows) GROUP BY item_number, vendor
