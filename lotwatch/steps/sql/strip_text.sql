SELECT vendor, count(*) AS row_count,
       trim(vendor, $whitespace) AS stripped
FROM inspection_history GROUP BY vendor
