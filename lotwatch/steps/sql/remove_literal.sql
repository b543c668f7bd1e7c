SELECT division, count(*) AS row_count,
       replace(division, 'Division ', '') AS recorded
FROM inspection_status GROUP BY division
