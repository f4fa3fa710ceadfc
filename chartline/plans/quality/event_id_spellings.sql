WITH spellings AS (
    SELECT tenantId, eventId, count(*) AS deliveries
    FROM single_deliveries
    WHERE trim(eventId, ' ') <> ''
    GROUP BY ALL
)
SELECT
    tenantId,
    lower(trim(eventId, ' ')) AS plain_id,
    count(*) AS spellings,
    first(eventId ORDER BY deliveries DESC, eventId) AS usual_spelling,
    (sum(deliveries) - max(deliveries))::BIGINT AS deviating_deliveries
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
