WITH recent AS (
  SELECT * FROM ($inspections) WHERE vendor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vendor, item_number ORDER BY $newest_first) <= 5
)
SELECT vendor, item_number, count(*) AS inspections, count(*) FILTER (results = 'A') AS accepts,
       if(accepts = 5, 'N', 'Y') AS judge,
       CASE WHEN accepts = 5 THEN 'cleared' WHEN bool_or(results = 'R') THEN 'rejected'
            ELSE 'too_few' END AS reason,
       max(inspection_date) AS latest_date
FROM recent GROUP BY vendor, item_number
