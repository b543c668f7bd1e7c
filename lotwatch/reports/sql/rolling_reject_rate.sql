SELECT DISTINCT vendor, inspection_date, count(*) OVER period AS inspections,
       count(*) FILTER (results = 'R') OVER period AS rejects, rejects / inspections AS reject_rate
FROM ($dated_inspections)
WINDOW period AS (PARTITION BY vendor ORDER BY inspection_date RANGE INTERVAL 89 DAY PRECEDING)
