SELECT product_family_key,
       row_number() OVER (PARTITION BY product_family_key ORDER BY $newest_first) AS position,
       seq, id, vendor, item_number, inspection_date, results
FROM ($inspected_history) QUALIFY position <= 5
