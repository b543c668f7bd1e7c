WITH preceded AS (
  SELECT results, reject_code, string_agg(results, '') OVER (
    PARTITION BY vendor, item_number ORDER BY $newest_first
    ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS older
  FROM ($dated_inspections)
),
judged AS (
  SELECT n::INTEGER AS n, results, reject_code, starts_with(older, repeat('A', n)) AS skip
  FROM range(1, 11) AS rules(n) LEFT JOIN preceded ON true
)
SELECT n, count(results) AS inspections, count(*) FILTER (skip) AS skippable,
       count(*) FILTER (skip AND results = 'R') AS missed_rejects,
       count(*) FILTER (skip AND results = 'R' AND reject_code = 'Functional') AS missed_functional,
       missed_rejects / nullif(skippable, 0) AS miss_rate
FROM judged GROUP BY n
