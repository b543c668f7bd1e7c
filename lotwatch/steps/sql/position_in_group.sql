SELECT seq, vendor, inspection_date, position FROM ($vendor_event_gaps)
