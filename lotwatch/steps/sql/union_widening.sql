SELECT * FROM ($rename_columns) UNION ALL BY NAME SELECT * FROM ($drop_columns)
