SELECT defect_code, count(*) AS row_count,
       $standard_defect_code AS canonical
FROM ncmr_reports GROUP BY defect_code
