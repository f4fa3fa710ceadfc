SELECT delivery_id, eventId, COLUMNS('_version$')
FROM flat_rows
