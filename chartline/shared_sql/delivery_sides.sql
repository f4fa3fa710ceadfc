-- Each delivery's two lists of conditions, one per row.
SELECT delivery_id, landed_at, eventId, tenantId, 'diagnosis' AS side, event.diagnosis AS conditions
FROM single_deliveries
UNION ALL
SELECT delivery_id, landed_at, eventId, tenantId, 'diagnosticHypothesis', event.diagnosticHypothesis
FROM single_deliveries
