SELECT trim(h.vendor, $whitespace) AS vendor,
       upper(trim(h.item_number, $whitespace)) AS item_number,
       max(inspection_date) AS last_seen, $as_of - last_seen AS days_silent,
       last_seen + 181 AS stale_from
FROM inspection_history h
WHERE results IN ('A', 'R', 'G', 'W') AND h.vendor IS NOT NULL AND h.item_number IS NOT NULL
  AND inspection_date <= $as_of
GROUP BY 1, 2 HAVING days_silent > 180
