-- Reads the table expression "records".
SELECT * REPLACE (
  trim(po_number, $whitespace) AS po_number,
  $padded_item AS item_number,
  CASE WHEN results = 'A' THEN NULL ELSE reject_code END AS reject_code)
FROM (SELECT * REPLACE (trim(item_number, $whitespace) AS item_number) FROM records)
WHERE coalesce(id NOT IN (1, 7923, 125824), true)
  AND NOT coalesce(regexp_matches(inspector, 'Quorvane|Teskally|Brimmoch'), false)
