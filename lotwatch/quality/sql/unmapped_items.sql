WITH materials AS (
  SELECT upper(trim(material_number, $whitespace)) AS item_number,
         first(trim(product_family, $whitespace) ORDER BY seq DESC) AS family
  FROM product_family_map WHERE material_number IS NOT NULL GROUP BY 1
),
items AS (
  SELECT upper(trim(item_number, $whitespace)) AS item, count(*) AS row_count,
         count(DISTINCT vendor_code) AS vendor_codes, max(inspection_date) AS latest_date
  FROM inspection_history WHERE results IN ('A', 'R') AND item_number IS NOT NULL GROUP BY 1
)
SELECT item AS item_number,
       CASE WHEN item IN (SELECT m.item_number FROM materials m) THEN 'blank_family'
            WHEN item IN (SELECT $padded_item FROM materials) THEN 'unpadded'
            ELSE 'absent' END AS reason,
       row_count, vendor_codes, latest_date
FROM items WHERE item NOT IN (SELECT m.item_number FROM materials m WHERE family <> '')
