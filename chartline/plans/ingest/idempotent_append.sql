SELECT * EXCLUDE (delivery_id, landed_at, event_date, ano, mes)
FROM flat_rows AS offered
WHERE NOT EXISTS (
    SELECT 1
    FROM stored_records AS kept
    WHERE kept.eventId IS NOT DISTINCT FROM offered.eventId
        AND kept.updatedAt IS NOT DISTINCT FROM offered.updatedAt
)
QUALIFY 1 = row_number() OVER (PARTITION BY eventId, updatedAt ORDER BY delivery_id DESC)
UNION ALL BY NAME
SELECT * FROM stored_records
