SELECT * EXCLUDE (event_date, ano, mes) FROM flat_rows
