SELECT results, reject_code, count(*) AS row_count,
       CASE WHEN results = 'A' THEN NULL ELSE reject_code END AS kept
FROM offline_records GROUP BY results, reject_code
