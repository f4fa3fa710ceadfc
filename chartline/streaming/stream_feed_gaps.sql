WITH gaps AS (
    SELECT
        tenantId,
        lag(landed_at) OVER (PARTITION BY tenantId ORDER BY landed_at) AS silent_from,
        landed_at AS resumed_at
    FROM (SELECT DISTINCT tenantId, landed_at FROM timeline_events WHERE tenantId IS NOT NULL)
    QUALIFY resumed_at > silent_from + INTERVAL 48 HOURS
)
SELECT gaps.*, count(DISTINCT delivery_id) AS burst_deliveries
FROM gaps
JOIN timeline_events AS sent
    ON sent.tenantId = gaps.tenantId
    AND landed_at >= resumed_at
    AND landed_at < resumed_at + INTERVAL 1 HOUR
GROUP BY ALL
