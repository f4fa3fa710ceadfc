SELECT delivery_id, eventId, COLUMNS('_(code|title)$')
FROM flat_rows
