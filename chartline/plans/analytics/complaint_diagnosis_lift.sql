WITH used AS (
    SELECT * FROM latest_rows WHERE len(complaint_ids) > 0 AND len(leaves) > 0
),
complaints AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_id) AS complaint_events
    FROM (SELECT eventId, unnest(complaint_ids) AS complaint_id FROM used)
),
codes AS (
    SELECT *, count(*) OVER (PARTITION BY leaf_code) AS diagnosis_events
    FROM (SELECT eventId, unnest(leaves) AS leaf_code FROM used)
)
SELECT
    complaint_id, leaf_code, count(*) AS events, complaint_events, diagnosis_events,
    events / complaint_events AS confidence,
    events * (SELECT count(*) FROM used) / (complaint_events * diagnosis_events) AS lift
FROM complaints JOIN codes USING (eventId)
GROUP BY complaint_id, leaf_code, complaint_events, diagnosis_events
HAVING events >= 3
