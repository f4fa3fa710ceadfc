SELECT * EXCLUDE (event_date, updatedAt, delivery_id)
FROM report_rows
WHERE mes = 3
QUALIFY tenantId = 33 AND 1 = row_number() OVER (
    PARTITION BY eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
)
