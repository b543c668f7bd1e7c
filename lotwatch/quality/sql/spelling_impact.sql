WITH unified AS (SELECT * REPLACE ($plain_vendor_name AS vendor) FROM inspection_history)
SELECT listed.vendor, listed.item_number, listed.judge, other.judge AS judge_if_unified
FROM (SELECT *, $plain_vendor_name AS name FROM ($item_status_complete)) listed
LEFT JOIN (
  WITH inspection_history AS (SELECT * FROM unified) SELECT * FROM ($item_status_complete)
) other ON other.vendor = listed.name AND other.item_number = listed.item_number
WHERE listed.judge IS DISTINCT FROM other.judge
