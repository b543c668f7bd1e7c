WITH inspected AS ($inspections)
SELECT o.seq AS offline_seq, q.seq AS qim_seq,
       abs(o.inspection_date - q.inspection_date) AS days_apart,
       o.results = q.results AS same_results
FROM inspected o JOIN inspected q USING (vendor, item_number, lot_number)
WHERE o.branch = 1 AND q.branch = 0 AND item_number <> 'NONE' AND days_apart <= 3
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY days_apart, q.seq) = 1
