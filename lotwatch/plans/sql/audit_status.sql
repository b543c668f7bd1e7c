SELECT 'items' AS list_name, item_key AS entry, NULL::VARCHAR AS item_number, judge,
       NULL::BIGINT AS days, NULL::BIGINT AS events
FROM ($item_status)
UNION ALL
SELECT 'product_family', product_family_key, NULL, judge, NULL, NULL FROM ($family_status)
UNION ALL
SELECT 'rek_key', item_key, NULL, NULL, NULL, NULL FROM ($functional_rejects)
UNION ALL
SELECT 'overdue', vendor, NULL, NULL, gap_days, "count" FROM ($overdue_vendors)
UNION ALL
SELECT 'unNewItem', vendor, item_number, NULL, NULL, size FROM ($established_items)
UNION ALL
SELECT 'overdue_6month', vendor, item_number, NULL, days_difference, NULL FROM ($stale_items)
