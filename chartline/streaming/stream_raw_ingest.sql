SELECT DISTINCT ON (delivery_id) * EXCLUDE (event_date, ano, mes) FROM flat_rows
