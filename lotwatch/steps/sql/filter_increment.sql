SELECT * FROM ($eligible_exports) WHERE inspection_number > 93995
