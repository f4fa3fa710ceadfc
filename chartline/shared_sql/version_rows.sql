-- Each dated version of an event, represented by its greatest delivery.
SELECT *
FROM dated_rows
WHERE eventId IS NOT NULL AND event_date IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY eventId, updatedAt ORDER BY delivery_id DESC)
