WITH RECURSIVE links AS (
  SELECT DISTINCT upper(trim(vendor, $whitespace)) AS name,
         nullif(upper(trim(vendor_code, $whitespace)), '') AS code
  FROM inspection_history WHERE name <> ''
),
reach(vendor, name) AS (
  SELECT name, name FROM links
  UNION
  SELECT reach.vendor, b.name
  FROM reach JOIN links a ON a.name = reach.name JOIN links b ON a.code = b.code
)
SELECT vendor, min(name) AS cluster, count(DISTINCT name) AS names, count(DISTINCT code) AS codes
FROM reach JOIN links USING (name) GROUP BY vendor
