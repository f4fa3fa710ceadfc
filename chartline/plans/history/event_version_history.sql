SELECT
    eventId,
    row_number() OVER versions::INT AS version_number,
    updatedAt,
    lead(updatedAt) OVER versions AS valid_until,
    valid_until IS NULL AS is_current,
    delivery_id,
    tenantId,
    event.severity.id AS severity_id,
    event.resolution.id AS resolution_id
FROM version_rows
WINDOW versions AS (PARTITION BY eventId ORDER BY event_date, updatedAt)
