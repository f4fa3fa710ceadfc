SELECT DISTINCT * FROM stored_records
