WITH sent AS (
    SELECT tenantId, ano, mes, eventId, updatedAt FROM dated_rows
),
kept AS (
    SELECT tenantId, ano, mes, eventId, updatedAt FROM dated_records
),
sorted AS (
    SELECT *, 'both' AS kind FROM (SELECT * FROM sent INTERSECT SELECT * FROM kept)
    UNION ALL
    SELECT *, 'sent' FROM (SELECT * FROM sent EXCEPT SELECT * FROM kept)
    UNION ALL
    SELECT *, 'kept' FROM (SELECT * FROM kept EXCEPT SELECT * FROM sent)
    UNION ALL
    SELECT *, 'surplus' FROM (SELECT * FROM kept EXCEPT ALL SELECT DISTINCT * FROM kept)
)
SELECT
    tenantId, ano, mes,
    count(*) FILTER (kind = 'both') AS in_both,
    count(*) FILTER (kind = 'sent') AS source_only,
    count(*) FILTER (kind = 'kept') AS stored_only,
    count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM sorted
GROUP BY ALL
