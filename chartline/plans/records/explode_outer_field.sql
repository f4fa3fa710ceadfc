SELECT
    delivery_id, eventId, tenantId,
    unnest(CASE
        WHEN len(event.diagnosis) > 0 THEN [x.leaf.code FOR x IN event.diagnosis] ELSE [NULL]
    END) AS diagnosis_leaf_code
FROM timeline_events
