SELECT vendor, item_number, count(*) AS size FROM ($inspections) WHERE vendor IS NOT NULL
GROUP BY vendor, item_number HAVING size >= 5
