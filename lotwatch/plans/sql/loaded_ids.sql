SELECT DISTINCT id FROM inspection_history
WHERE id IS NOT NULL AND path = 'QIM' AND inspection_date >= DATE '2022-01-01'
