SELECT eventId, tenantId, event.severity.id AS severity_id, first_landed, last_landed
FROM latest_rows
JOIN (
    SELECT eventId, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM timeline_events
    GROUP BY eventId
) USING (eventId)
WHERE event.severity.id IS NOT NULL
    AND event.resolution.id IS NULL
    AND last_landed < (SELECT max(landed_at) FROM timeline_events) - INTERVAL 48 HOURS
