SELECT path, count(*) AS row_count, coalesce(starts_with(path, 'QIM'), false) AS from_system
FROM inspection_history GROUP BY path
