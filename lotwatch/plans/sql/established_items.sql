SELECT vendor, item_number, count(*) AS size, item_number || vendor AS item_key
FROM ($dated_inspections)
WHERE inspection_date > $as_of - 1825
GROUP BY vendor, item_number
HAVING count(*) >= 5
