WITH pairs AS (
  SELECT * FROM ($item_status_complete)
  JOIN (SELECT vendor, item_number, count(*) AS overall FROM ($inspections) GROUP BY 1, 2)
  USING (vendor, item_number)
  WHERE item_number <> 'NONE'
)
SELECT t.vendor, t.item_number, t.inspections - t.accepts AS recent_rejects,
       count(c.vendor) AS alternatives,
       first(c.vendor ORDER BY c.overall DESC, c.vendor) AS best_vendor
FROM pairs t LEFT JOIN pairs c ON c.item_number = t.item_number AND c.accepts = 5
WHERE t.inspections > t.accepts
GROUP BY 1, 2, 3
