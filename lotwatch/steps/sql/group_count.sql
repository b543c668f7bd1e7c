SELECT item_key, count(*) AS size FROM ($inspections) GROUP BY item_key
