regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(defect_code,
  '.*Functional.*', 'Functional', 'g'),
  '.*Dimensional.*', 'Dimensional', 'g'),
  '.*Foreign Particulate.*', 'Foreign Particulate', 'g'),
  '.*Packaging/Labeling.*', 'Labeling', 'g'),
  '.*Visual.*', 'Visual', 'g')
