WITH diagnosed AS (
    SELECT tenantId, chapters FROM latest_rows WHERE tenantId IS NOT NULL AND len(chapters) > 0
),
cells AS (
    SELECT
        tenantId, chapter_code,
        count(*) FILTER (list_contains(chapters, chapter_code)) AS events,
        count(*) AS total
    FROM (
        SELECT
            *,
            unnest((SELECT list_distinct(flatten(list(chapters))) FROM diagnosed)) AS chapter_code
        FROM diagnosed
    )
    GROUP BY ALL
)
SELECT
    tenantId, chapter_code, events,
    events / total AS share,
    (sum(events) OVER everyone - events) / nullif(sum(total) OVER everyone - total, 0)
        AS others_share,
    share / nullif(others_share, 0) AS ratio
FROM cells
WINDOW everyone AS (PARTITION BY chapter_code)
