SELECT delivery_id, eventId, COLUMNS('_book$')
FROM flat_rows
