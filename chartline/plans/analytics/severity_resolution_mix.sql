SELECT
    *,
    events / sum(events) OVER (PARTITION BY tenantId, recordAppointmentType_id, severity_id)
        AS share
FROM (
    SELECT
        tenantId,
        event.recordAppointmentType.id AS recordAppointmentType_id,
        event.severity.id AS severity_id,
        event.resolution.id AS resolution_id,
        count(*) AS events
    FROM latest_rows
    GROUP BY ALL
)
