WITH candidates AS (
    SELECT
        request_id, eventId, event_date, updatedAt, delivery_id,
        sent.tenantId = asked.tenantId AS own,
        landed_at <= requested_at AS known
    FROM report_requests AS asked
    JOIN dated_rows AS sent ON sent.mes = asked.mes AND sent.ano = coalesce(asked.ano, sent.ano)
    WHERE eventId IS NOT NULL
),
earlier AS (
    SELECT request_id, eventId, updatedAt AS was
    FROM candidates
    WHERE known
    QUALIFY own AND 1 = row_number() OVER (
        PARTITION BY request_id, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
),
present AS (
    SELECT request_id, eventId, updatedAt AS is_now
    FROM candidates
    QUALIFY own AND 1 = row_number() OVER (
        PARTITION BY request_id, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
)
SELECT
    request_id,
    count(was) AS events_then,
    count(is_now) AS events_now,
    count(is_now) FILTER (was IS NULL) AS added,
    count(was) FILTER (is_now IS NULL) AS removed,
    count(*) FILTER (was <> is_now) AS revised
FROM report_requests
LEFT JOIN (SELECT * FROM earlier FULL JOIN present USING (request_id, eventId)) USING (request_id)
GROUP BY request_id
