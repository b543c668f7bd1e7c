SELECT seq,
       row_number() OVER (ORDER BY vendor NULLS LAST, item_number DESC NULLS LAST,
                                   inspection_date DESC NULLS LAST, seq) AS position,
       vendor, item_number, inspection_date, results
FROM inspection_history
