SELECT * FROM (
  SELECT seq, coalesce(upper(trim(material_number, $whitespace)), 'NAN') AS material_number,
         upper(trim(product_family, $whitespace)) AS product_family
  FROM product_family_map)
QUALIFY seq = max(seq) OVER (PARTITION BY material_number)
