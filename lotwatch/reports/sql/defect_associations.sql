WITH RECURSIVE sightings AS (
  SELECT DISTINCT vendor_code, year(inspection_date) AS y,
         lower(trim(reject_code, $whitespace)) AS defect
  FROM inspection_history
  WHERE results = 'R' AND vendor_code IS NOT NULL AND inspection_date IS NOT NULL AND defect <> ''
),
subsets AS (
  SELECT vendor_code, y, [defect] AS members FROM sightings
  UNION ALL
  SELECT vendor_code, y, list_append(members, defect)
  FROM subsets JOIN sightings USING (vendor_code, y) WHERE defect > members[-1]
),
frequent AS (
  SELECT members, count(*) AS n, (SELECT count(DISTINCT (vendor_code, y)) FROM sightings) AS total
  FROM subsets GROUP BY members HAVING n >= 2 AND n * 100 >= total
),
rules AS (SELECT *, unnest(members) AS consequent FROM frequent WHERE length(members) > 1)
SELECT array_to_string(g.members, '|') AS antecedent, consequent, r.n AS baskets,
       r.n / g.n AS confidence, confidence * r.total / c.n AS lift
FROM rules r
JOIN frequent g ON g.members = [m FOR m IN r.members IF m <> r.consequent]
JOIN frequent c ON c.members = [r.consequent]
