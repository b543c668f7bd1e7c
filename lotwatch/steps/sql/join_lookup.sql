SELECT seq, item_number, product_family
FROM ($inspected_rows) LEFT JOIN ($product_family_dim) ON item_number = material_number
