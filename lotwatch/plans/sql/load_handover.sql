WITH cells AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM ($new_inspections))
  UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
headers AS (
  SELECT unnest(names) AS header, generate_subscripts(names, 1)::INTEGER AS position
  FROM (SELECT ['ID', 'PO Number', 'Lot Number', 'Vendor Code', 'Vendor', 'Factory', 'Division',
                'Inspection Date', 'Inspector', 'Manufacture Date', 'Item Number', 'Qty EA',
                'Results', 'Reject Code', 'Reject Description', 'Comments', 'Created', 'Created By',
                'Modified', 'Modified By', 'Path', 'Shipping Destination', 'Current Phase',
                'visit_type'] AS names)
)
SELECT header, position, count(name) AS row_count, count(cell) AS non_null,
       count(DISTINCT cell) AS distinct_values
FROM headers LEFT JOIN cells ON name = replace(lower(header), ' ', '_')
GROUP BY header, position
