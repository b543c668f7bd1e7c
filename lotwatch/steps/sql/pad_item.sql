SELECT part_number, count(*) AS row_count, $padded_item AS padded
FROM (SELECT part_number, trim(part_number, $whitespace) AS item_number FROM inspection_status)
GROUP BY part_number, item_number
