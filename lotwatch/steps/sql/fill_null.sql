SELECT product_family, count(*) AS row_count,
       coalesce(upper(trim(product_family, $whitespace)), 'nan') AS spelled
FROM product_family_map GROUP BY product_family
