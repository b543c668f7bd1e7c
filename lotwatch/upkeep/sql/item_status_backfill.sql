WITH months AS (
  SELECT last_day(month::DATE) AS month_end
  FROM generate_series(DATE '2022-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS series(month)
),
recent AS (
  SELECT * FROM months JOIN ($dated_inspections) ON inspection_date <= month_end
  QUALIFY row_number() OVER (
    PARTITION BY month_end, vendor, item_number ORDER BY $newest_first) <= 5
),
pairs AS (
  SELECT month_end, vendor, count(*) FILTER (results = 'A') = 5 AS cleared,
         month_end - max(inspection_date) > 180 AS idle
  FROM recent GROUP BY month_end, vendor, item_number
)
SELECT month_end, vendor, count(*) AS items, count(*) FILTER (cleared) AS cleared_items,
       count(*) FILTER (idle) AS idle_items
FROM pairs GROUP BY month_end, vendor
