SELECT * FROM (
  SELECT seq, unnest([
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN coalesce(trim(vendor, $whitespace), '') = '' THEN 'missing_vendor' END,
    CASE WHEN coalesce(trim(item_number, $whitespace), '') = '' THEN 'missing_item' END,
    CASE WHEN inspection_date IS NULL THEN 'missing_date' END,
    CASE WHEN inspection_date > $as_of THEN 'future_date' END,
    CASE WHEN manufacture_date > inspection_date THEN 'made_after_inspection' END,
    CASE WHEN results IS NULL OR results NOT IN ('A', 'R', 'G', 'W') THEN 'unknown_result' END,
    CASE WHEN results = 'R' AND reject_code IS NULL THEN 'reject_without_code' END,
    CASE WHEN results = 'A' AND reject_code IS NOT NULL THEN 'code_on_accept' END,
    CASE WHEN qty_ea <= 0 THEN 'bad_quantity' END]) AS rule
  FROM inspection_history)
WHERE rule IS NOT NULL
