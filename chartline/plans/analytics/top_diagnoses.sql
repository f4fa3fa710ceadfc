WITH diagnosed AS (
    SELECT tenantId, ano, mes, leaves, count(*) OVER (PARTITION BY tenantId, ano, mes) AS total
    FROM latest_rows
    WHERE event_date IS NOT NULL AND len(leaves) > 0
),
counts AS (
    SELECT tenantId, ano, mes, total, leaf_code, count(*) AS events
    FROM (SELECT *, unnest(leaves) AS leaf_code FROM diagnosed)
    GROUP BY ALL
)
SELECT
    tenantId, ano, mes,
    row_number() OVER (
        PARTITION BY tenantId, ano, mes ORDER BY events DESC, leaf_code
    )::INT AS place,
    leaf_code, leaf_title, events,
    events / total AS share
FROM counts LEFT JOIN code_book USING (leaf_code)
QUALIFY place <= 10
