WITH spelled AS (
  SELECT vendor, item_number, string_agg(results, '' ORDER BY $newest_first) AS outcomes
  FROM ($inspections) WHERE vendor IS NOT NULL GROUP BY vendor, item_number
)
SELECT vendor, item_number, length(split_part(outcomes, 'R', 1)) AS current_streak,
       length(list_max(string_split(outcomes, 'R'))) AS longest_streak,
       length(list_max(string_split(outcomes, 'A'))) AS longest_reject_run,
       greatest(5 - current_streak, 0) AS passes_needed
FROM spelled
