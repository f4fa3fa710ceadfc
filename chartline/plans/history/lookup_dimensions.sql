WITH mentions AS (
    SELECT 'recordAppointmentType' AS dimension, event.recordAppointmentType AS x, landed_at
    FROM single_deliveries
    UNION ALL
    SELECT 'resolution', event.resolution, landed_at FROM single_deliveries
    UNION ALL
    SELECT 'severity', event.severity, landed_at FROM single_deliveries
    UNION ALL
    SELECT 'complaints', unnest(event.complaints), landed_at FROM single_deliveries
),
named AS (
    SELECT
        dimension, x.id, nullif(x.name, '') AS name, landed_at,
        count(*) OVER (PARTITION BY dimension, x.id, x.name) AS uses
    FROM mentions
    WHERE x.id IS NOT NULL
)
SELECT
    dimension, id,
    first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS usual_name,
    count(DISTINCT name) AS name_variants,
    count(*) AS mentions,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM named
GROUP BY dimension, id
