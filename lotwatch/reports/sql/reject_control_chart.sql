WITH months AS (
  SELECT vendor, date_trunc('month', inspection_date)::DATE AS month_start, count(*) AS n,
         count(*) FILTER (results = 'R') AS rejects
  FROM ($dated_inspections) GROUP BY 1, 2
)
SELECT m.vendor, m.month_start, m.n AS inspections, m.rejects / m.n AS reject_rate,
       sum(b.rejects) / sum(b.n) AS baseline_rate,
       baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / m.n) AS upper_limit,
       reject_rate - upper_limit > 1e-9 AS out_of_control
FROM months m JOIN months b ON b.vendor = m.vendor AND b.month_start < m.month_start
                           AND b.month_start >= m.month_start - INTERVAL 12 MONTH
GROUP BY m.vendor, m.month_start, m.n, m.rejects
HAVING sum(b.n) >= 20
