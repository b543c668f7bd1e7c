SELECT item_number, count(*) AS row_count,
       upper(trim(item_number, $whitespace)) AS normalized
FROM inspection_history GROUP BY item_number
