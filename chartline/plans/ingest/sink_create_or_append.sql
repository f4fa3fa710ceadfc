SELECT * EXCLUDE (delivery_id, landed_at, event_date, ano, mes) FROM flat_rows
UNION ALL BY NAME
SELECT * FROM stored_records
