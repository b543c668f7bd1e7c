WITH cards AS (
  SELECT vendor, date_trunc('quarter', inspection_date)::DATE AS quarter_start,
         count(*) AS inspections, count(*) FILTER (results = 'R') AS rejects,
         count(DISTINCT item_number) AS items, rejects / inspections AS reject_rate,
         try_cast(sum(if(results = 'R' AND qty_ea > 0, qty_ea, 0)) AS BIGINT) AS qty_rejected
  FROM ($dated_inspections) GROUP BY 1, 2
)
SELECT c.*, p.reject_rate AS previous_rate,
       rank() OVER (PARTITION BY c.quarter_start ORDER BY c.reject_rate DESC) AS quarter_rank
FROM cards c LEFT JOIN cards p
  ON p.vendor = c.vendor AND p.quarter_start = c.quarter_start - INTERVAL 3 MONTH
