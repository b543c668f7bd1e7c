SELECT * EXCLUDE (document_links, item_type, combine_inspection) FROM offline_records
