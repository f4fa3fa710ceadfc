WITH elements AS (
    SELECT eventId, tenantId, 'diagnosis' AS side, unnest(event.diagnosis) AS x FROM latest_rows
    UNION ALL
    SELECT eventId, tenantId, 'diagnosticHypothesis', unnest(event.diagnosticHypothesis)
    FROM latest_rows
)
SELECT
    tenantId, side, level,
    CASE WHEN level <> 'total' THEN x.chapter.code END AS chapter_code,
    CASE WHEN level IN ('block', 'leaf') THEN x.block.code END AS block_code,
    CASE WHEN level = 'leaf' THEN x.leaf.code END AS leaf_code,
    count(*) AS mentions,
    count(DISTINCT eventId) AS events
FROM (SELECT *, unnest(['total', 'chapter', 'block', 'leaf']) AS level FROM elements)
WHERE x IS NOT NULL
GROUP BY ALL
