SELECT delivery_id, eventId, tenantId, updatedAt, eventTypeName, event_date, ano, mes
FROM dated_rows
WHERE mes = 3
