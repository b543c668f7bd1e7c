WITH flagged AS (
  SELECT DISTINCT vendor, item_number,
    item_key NOT IN (SELECT item_key FROM ($item_status) WHERE judge = 'N') AS item_open,
    product_family_key NOT IN (
      SELECT product_family_key FROM ($family_status) WHERE judge = 'N') AS family_open,
    item_key IN ($functional_rejects) AS functional,
    vendor IN (SELECT vendor FROM ($overdue_vendors)) AS vendor_overdue,
    [vendor, item_number] NOT IN (SELECT [vendor, item_number] FROM ($established_items)) AS is_new,
    [vendor, item_number] IN (SELECT [vendor, item_number] FROM ($stale_items)) AS stale
  FROM ($inspected_history) WHERE vendor IS NOT NULL
),
counted AS (
  SELECT *, item_open::INTEGER + family_open::INTEGER + functional::INTEGER
            + vendor_overdue::INTEGER + is_new::INTEGER + stale::INTEGER AS reasons
  FROM flagged
)
SELECT *, row_number() OVER (
  PARTITION BY vendor ORDER BY functional DESC, reasons DESC, item_number) AS vendor_rank
FROM counted
