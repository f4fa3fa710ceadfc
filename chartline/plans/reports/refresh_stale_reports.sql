WITH builds AS (
    SELECT *, 'before' AS build FROM dated_rows WHERE landed_at < TIMESTAMP '2024-04-20'
    UNION ALL
    SELECT *, 'after' FROM dated_rows
),
winners AS (
    SELECT build, tenantId, ano, mes, delivery_id
    FROM builds
    WHERE event_date IS NOT NULL AND eventId IS NOT NULL
    QUALIFY tenantId IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY build, ano, mes, eventId
        ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
),
reports AS (
    SELECT
        tenantId, ano, mes,
        coalesce(list(delivery_id ORDER BY delivery_id) FILTER (build = 'before'), []) AS earlier,
        coalesce(list(delivery_id ORDER BY delivery_id) FILTER (build = 'after'), []) AS later
    FROM winners
    GROUP BY ALL
)
SELECT
    tenantId, ano, mes,
    CASE WHEN earlier = [] THEN 'create' WHEN later = [] THEN 'remove' ELSE 'rewrite' END AS action,
    len(earlier) AS rows_before,
    len(later) AS rows_after
FROM reports
WHERE earlier <> later
