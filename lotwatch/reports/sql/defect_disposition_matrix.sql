SELECT CASE WHEN contains(defect_code, 'Functional') THEN 'Functional'
            WHEN contains(defect_code, 'Dimensional') THEN 'Dimensional'
            WHEN contains(defect_code, 'Foreign Particulate') THEN 'Foreign Particulate'
            WHEN contains(defect_code, 'Packaging/Labeling') THEN 'Labeling'
            WHEN contains(defect_code, 'Visual') THEN 'Visual' ELSE 'Other' END AS category,
       year(opened_on)::INTEGER AS opened_year,
       count(*) FILTER (decided = 'Return to Supplier') AS returned,
       count(*) FILTER (decided = 'Accept As Is') AS accepted_as_is,
       count(*) FILTER (decided = 'unknown') AS unknown_disposition,
       count(*) AS reports
FROM (SELECT DISTINCT *, $standard_disposition AS decided FROM ncmr_reports)
WHERE current_phase IN $usable_phases
GROUP BY 1, 2
