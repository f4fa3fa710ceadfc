SELECT delivery_id, eventId, COLUMNS('^(recordAppointmentType|resolution|severity)_')
FROM flat_rows
