SELECT * EXCLUDE (event_date)
FROM report_rows
WHERE eventId IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
)
