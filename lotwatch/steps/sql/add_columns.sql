SELECT inspection_number, NULL::VARCHAR AS factory, NULL::TIMESTAMP AS created,
       NULL::VARCHAR AS created_by, NULL::TIMESTAMP AS modified, NULL::VARCHAR AS modified_by,
       'QIM' AS path
FROM inspection_status
