SELECT * FROM ($records_csv_handover)
