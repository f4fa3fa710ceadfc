WITH readings AS (
    SELECT
        *,
        unnest([1, 2, 3, 4]) AS preference,
        unnest(['day_first', 'epoch_millis', 'time_attached', 'landing_day']) AS reading,
        unnest([
            try_strptime(regexp_extract(updatedAt, '^(\d\d?/\d\d?/\d{4})(\D|$)', 1), '%d/%m/%Y'),
            epoch_ms(try_cast(regexp_extract(updatedAt, '^\d{13}$') AS BIGINT)),
            try_strptime(regexp_extract(updatedAt, '^(\d{4}-\d\d-\d\d)\d\d:', 1), '%Y-%m-%d'),
            landed_at
        ])::DATE AS proposed_date
    FROM single_deliveries
    WHERE event_date IS NULL
)
SELECT delivery_id, eventId, tenantId, updatedAt, reading, proposed_date
FROM readings
WHERE proposed_date <= landed_at::DATE + 1
QUALIFY 1 = row_number() OVER (PARTITION BY delivery_id ORDER BY preference)
