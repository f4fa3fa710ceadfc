WITH fields AS (
    SELECT
        tenantId,
        unnest([
            {'field': 'eventId', 'missing': eventId IS NULL, 'void': eventId = ''},
            {'field': 'updatedAt', 'missing': updatedAt IS NULL, 'void': updatedAt = ''},
            {'field': 'eventTypeName', 'missing': eventTypeName IS NULL,
                'void': eventTypeName = ''},
            {'field': 'recordAppointmentType', 'missing': event.recordAppointmentType IS NULL,
                'void': event.recordAppointmentType.id IS NULL
                    AND event.recordAppointmentType.name IS NULL},
            {'field': 'resolution', 'missing': event.resolution IS NULL,
                'void': event.resolution.id IS NULL
                    AND event.resolution.name IS NULL},
            {'field': 'severity', 'missing': event.severity IS NULL,
                'void': event.severity.id IS NULL
                    AND event.severity.name IS NULL},
            {'field': 'complaints', 'missing': event.complaints IS NULL,
                'void': len(event.complaints) = 0},
            {'field': 'diagnosis', 'missing': event.diagnosis IS NULL,
                'void': len(event.diagnosis) = 0},
            {'field': 'diagnosticHypothesis', 'missing': event.diagnosticHypothesis IS NULL,
                'void': len(event.diagnosticHypothesis) = 0}
        ]) AS x
    FROM single_deliveries
)
SELECT
    tenantId,
    x.field,
    count(*) AS deliveries,
    count(*) FILTER (x.missing) AS null_count,
    count(*) FILTER (x.void AND NOT x.missing) AS empty_count,
    (deliveries - null_count - empty_count) / deliveries AS filled_share
FROM fields
GROUP BY tenantId, x.field
