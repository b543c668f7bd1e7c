WITH counted AS (
  SELECT item_number, coalesce(vendor, 'None') AS vendor, count(*) AS row_count
  FROM ($inspected_rows) GROUP BY 1, 2
)
SELECT item_number || vendor AS item_key, item_number, vendor,
       count(*) OVER (PARTITION BY item_number || vendor) AS pairs, row_count
FROM counted QUALIFY pairs > 1
