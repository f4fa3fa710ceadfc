SELECT delivery_id, eventId, tenantId, updatedAt, eventTypeName, event_date, ano, mes
FROM dated_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
)
