DATE '2024-07-01'
