WITH weeks AS (
    SELECT tenantId, blocks, date_trunc('week', event_date)::DATE AS week_start
    FROM latest_rows
    WHERE event_date IS NOT NULL
),
counts AS (
    SELECT block_code, week_start, count(*) AS events, count(DISTINCT tenantId) AS tenants
    FROM (SELECT *, unnest(blocks) AS block_code FROM weeks)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(events), 0) / 8
            FROM counts
            WHERE block_code = own.block_code AND own.week_start - week_start BETWEEN 7 AND 56
        ) AS baseline,
        (
            SELECT count(*)
            FROM (SELECT DISTINCT week_start FROM weeks)
            WHERE own.week_start - week_start BETWEEN 7 AND 56
        ) AS active_weeks
    FROM counts AS own
)
SELECT block_code, week_start, events, baseline, tenants
FROM compared
WHERE events >= 3 AND events > 3 * baseline AND active_weeks = 8
