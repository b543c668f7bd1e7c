WITH both_sides AS (
  SELECT true AS offered, * FROM offline_records
  UNION ALL BY NAME
  SELECT false AS offered, * FROM inspection_history
  WHERE path IS NULL OR NOT starts_with(path, 'QIM')
),
keyed AS (
  SELECT * REPLACE ($padded_item AS item_number)
  FROM (SELECT * REPLACE (trim(vendor, $whitespace) AS vendor,
                          upper(trim(item_number, $whitespace)) AS item_number) FROM both_sides)
),
offers AS (
  SELECT * FROM keyed WHERE offered
  QUALIFY row_number() OVER (
    PARTITION BY lot_number, vendor, item_number, inspector, inspection_date
    ORDER BY modified DESC NULLS LAST, id NULLS LAST, results NULLS LAST) = 1
)
SELECT o.lot_number, o.vendor, o.item_number, o.inspector, o.inspection_date, o.id, o.results,
       CASE WHEN count(t.seq) = 0 THEN 'inserted'
            WHEN bool_and(t.results IS NOT DISTINCT FROM o.results) THEN 'unchanged'
            ELSE 'updated' END AS action,
       count(t.seq) AS target_rows
FROM offers o LEFT JOIN (SELECT * FROM keyed WHERE NOT offered) t
  ON o.lot_number IS NOT DISTINCT FROM t.lot_number AND o.vendor IS NOT DISTINCT FROM t.vendor
 AND o.item_number IS NOT DISTINCT FROM t.item_number
 AND o.inspector IS NOT DISTINCT FROM t.inspector
 AND o.inspection_date IS NOT DISTINCT FROM t.inspection_date
GROUP BY o.lot_number, o.vendor, o.item_number, o.inspector, o.inspection_date, o.id, o.results
