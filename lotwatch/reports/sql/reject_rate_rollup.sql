SELECT (3 - bit_count(grouping(division, product_family, inspection_year)))::INTEGER AS level,
       division, product_family, inspection_year, count(*) AS inspections,
       count(*) FILTER (results = 'R') AS rejects, count(DISTINCT vendor) AS vendors,
       rejects / inspections AS reject_rate
FROM (SELECT *, year(inspection_date)::INTEGER AS inspection_year FROM ($inspected_history))
GROUP BY ROLLUP (division, product_family, inspection_year)
HAVING count(*) > 0
