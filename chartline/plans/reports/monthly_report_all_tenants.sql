SELECT * EXCLUDE (event_date, updatedAt, delivery_id)
FROM report_rows
WHERE event_date IS NOT NULL AND tenantId IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tenantId, ano, mes, eventId
    ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
)
