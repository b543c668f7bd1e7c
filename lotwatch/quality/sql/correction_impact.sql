WITH corrected AS (
  SELECT * EXCLUDE (branch) FROM ($inspected_rows)
  QUALIFY seq = if(branch = 0,
    max(seq) OVER (PARTITION BY branch, id),
    max(seq) OVER (
      PARTITION BY branch, lot_number, vendor, item_number, inspector, inspection_date))
)
SELECT vendor, item_number, listed.judge, other.judge AS judge_if_corrected
FROM ($item_status_complete) listed
FULL JOIN (
  WITH inspection_history AS (SELECT * FROM corrected) SELECT * FROM ($item_status_complete)
) other USING (vendor, item_number)
WHERE listed.judge IS DISTINCT FROM other.judge
