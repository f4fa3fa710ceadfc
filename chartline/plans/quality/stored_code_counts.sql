WITH sides AS (
    SELECT eventId, tenantId, 'diagnosis' AS side, diagnosis_leaf_code AS joined FROM stored_records
    UNION ALL
    SELECT eventId, tenantId, 'diagnosticHypothesis', diagnosticHypothesis_leaf_code
    FROM stored_records
),
lists AS (
    SELECT *, [piece FOR piece IN string_split(joined, ', ') IF piece <> ''] AS pieces
    FROM sides
    WHERE eventId IS NOT NULL
)
SELECT
    tenantId, side, leaf_code,
    count(DISTINCT eventId) AS events,
    count(DISTINCT eventId) FILTER (leaf_code = pieces[1]) AS first_listed_events
FROM (SELECT *, unnest(pieces) AS leaf_code FROM lists)
GROUP BY ALL
