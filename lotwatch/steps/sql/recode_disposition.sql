SELECT disposition_type, count(*) AS row_count,
       $standard_disposition AS recorded
FROM ncmr_reports GROUP BY disposition_type
