SELECT vendor, inspection_date, position AS first_position, gap_days
FROM ($vendor_event_gaps) WHERE gap_days > 90
QUALIFY position = min(position) OVER (PARTITION BY vendor)
