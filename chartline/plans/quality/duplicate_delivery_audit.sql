WITH versions AS (
    SELECT
        tenantId, eventId, updatedAt,
        count(*) AS all_rows,
        count(DISTINCT delivery_id) AS deliveries,
        count(DISTINCT (eventTypeName, event)) AS contents
    FROM timeline_events
    GROUP BY ALL
)
SELECT
    tenantId,
    sum(all_rows)::BIGINT AS row_count,
    sum(all_rows - deliveries)::BIGINT AS retries,
    sum(deliveries - contents)::BIGINT AS resends,
    sum(contents)::BIGINT AS documents,
    count(*) FILTER (eventId IS NOT NULL AND updatedAt IS NOT NULL AND contents > 1) AS conflicts
FROM versions
GROUP BY tenantId
