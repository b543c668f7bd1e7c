SELECT * REPLACE (trim(vendor, $whitespace) AS vendor,
                  coalesce(upper(trim(item_number, $whitespace)), 'NONE') AS item_number),
       CASE WHEN starts_with(path, 'QIM') THEN 0 ELSE 1 END AS branch
FROM inspection_history
WHERE results IN ('A', 'R')
