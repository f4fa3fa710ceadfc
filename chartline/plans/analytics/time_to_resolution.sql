WITH spans AS (
    SELECT
        eventId,
        min(event_date) FILTER (event.resolution.id IS NOT NULL) - min(event_date) AS days
    FROM dated_rows
    WHERE event_date IS NOT NULL
    GROUP BY eventId
)
SELECT
    tenantId,
    event.severity.id AS severity_id,
    count(*) AS events,
    count(days) AS resolved_events,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(days) + 1) // 2]::INT AS median_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10]::INT AS p90_days
FROM latest_rows JOIN spans USING (eventId)
GROUP BY ALL
