WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY inspection_number, po_number, lot_number, supplier_number, supplier_name, division,
                 date, inspector_name, manufacturing_year, manufacturing_month, part_number,
                 total_quantity_received, result, shipping_destination, re_inspection, ncmr_number,
                 remarks
    ORDER BY exported_on) AS copy_number
  FROM inspection_status
)
SELECT exported_on,
       CASE WHEN re_inspection = 'Yes' THEN 'reinspection'
            WHEN date IS NULL OR date < DATE '2022-01-01' THEN 'before_start'
            WHEN inspection_number IS NULL OR inspection_number <= 93995 THEN 'below_mark'
            WHEN copy_number > 1 THEN 'repeat'
            WHEN inspection_number IN ($loaded_ids) THEN 'loaded'
            WHEN $has_impossible_date THEN 'quarantined'
            WHEN inspection_number IN (1, 7923, 125824)
              OR regexp_matches(inspector_name, 'Quorvane|Teskally|Brimmoch') THEN 'excluded'
            ELSE 'new' END AS outcome,
       count(*) AS row_count
FROM numbered GROUP BY 1, 2
