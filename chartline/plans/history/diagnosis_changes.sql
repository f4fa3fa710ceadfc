WITH steps AS (
    SELECT
        eventId, updatedAt, tenantId,
        coalesce(list_distinct([x.leaf.code FOR x IN event.diagnosis]), []) AS later,
        lag(later) OVER (PARTITION BY eventId ORDER BY event_date, updatedAt) AS earlier
    FROM version_rows
    QUALIFY earlier IS NOT NULL
)
SELECT eventId, updatedAt, leaf_code, tenantId, 'added' AS change
FROM (SELECT *, unnest(later) AS leaf_code FROM steps)
WHERE NOT list_contains(earlier, leaf_code)
UNION ALL
SELECT eventId, updatedAt, leaf_code, tenantId, 'removed'
FROM (SELECT *, unnest(earlier) AS leaf_code FROM steps)
WHERE NOT list_contains(later, leaf_code)
