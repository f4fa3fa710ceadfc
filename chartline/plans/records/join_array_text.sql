SELECT delivery_id, eventId, COLUMNS('^complaints_')
FROM flat_rows
