WITH judged AS (
    SELECT
        ano, mes, eventId, tenantId,
        first(tenantId) OVER rivals AS winning_tenant,
        first(delivery_id) OVER rivals AS winning_delivery
    FROM single_deliveries
    WHERE event_date IS NOT NULL AND eventId IS NOT NULL
    WINDOW rivals AS (
        PARTITION BY ano, mes, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
)
SELECT *, count(*) AS lost_deliveries
FROM judged
WHERE tenantId IS NOT NULL AND tenantId IS DISTINCT FROM winning_tenant
GROUP BY ALL
