SELECT * FROM ($loaded_ids)
