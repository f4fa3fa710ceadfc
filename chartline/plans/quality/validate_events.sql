WITH checks AS (
    SELECT
        delivery_id,
        unnest([
            CASE WHEN eventId IS NULL OR trim(eventId, ' ') = '' THEN 'no_event_id' END,
            CASE WHEN slug IS NULL THEN 'unknown_tenant' END,
            CASE WHEN event_date IS NULL THEN 'no_date' END,
            CASE WHEN event_date > landed_at::DATE + 1 THEN 'future_date' END,
            CASE WHEN event IS NULL THEN 'no_event' END,
            CASE WHEN len([
                x FOR x IN list_concat(event.diagnosis, event.diagnosticHypothesis)
                IF coalesce(x.leaf.code, '') = ''
            ]) > 0 THEN 'no_leaf_code' END
        ]) AS problem,
        eventId,
        tenantId
    FROM single_deliveries LEFT JOIN tenants USING (tenantId)
)
SELECT * FROM checks WHERE problem IS NOT NULL
