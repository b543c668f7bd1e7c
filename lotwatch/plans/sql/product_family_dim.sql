SELECT coalesce(upper(trim(m.material_number, $whitespace)), 'NAN') AS material_number,
       first(upper(trim(m.product_family, $whitespace)) ORDER BY seq DESC) AS product_family
FROM product_family_map m
GROUP BY 1
