SELECT inspection_date, count(*) AS row_count,
       $as_of - inspection_date AS age_days
FROM inspection_history GROUP BY inspection_date
