SELECT
    eventId,
    tenantId,
    event.severity.id AS severity_id,
    row_number() OVER (stratum ORDER BY sha256(eventId))::INT AS draw,
    delivery_id,
    count(*) OVER stratum AS stratum_events,
    stratum_events / least(stratum_events, 20) AS weight
FROM latest_rows
WINDOW stratum AS (PARTITION BY tenantId, event.severity.id)
QUALIFY draw <= 20
