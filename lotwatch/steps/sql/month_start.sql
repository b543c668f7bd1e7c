SELECT manufacturing_year, manufacturing_month, count(*) AS row_count,
       CASE WHEN NOT $has_impossible_date
            THEN try(make_date(manufacturing_year, manufacturing_month, 1)) END AS manufacture_date,
       $has_impossible_date AS impossible
FROM inspection_status GROUP BY manufacturing_year, manufacturing_month
