SELECT delivery_id, eventId, tenantId, COLUMNS('_(code|title)$')
FROM report_rows
