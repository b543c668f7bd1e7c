SELECT * FROM main.inspection_history WHERE inspection_date < DATE '2024-04-01'
