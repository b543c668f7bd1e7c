coalesce(nullif(lower(regexp_replace(vendor, '[^\p{L}\p{N}]', '', 'g')), ''), vendor)
