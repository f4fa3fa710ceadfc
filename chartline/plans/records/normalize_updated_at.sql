WITH parts AS (
    SELECT
        *,
        regexp_extract(
            updatedAt,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM single_deliveries
)
SELECT
    delivery_id, updatedAt, event_date, ano, mes,
    CASE WHEN event_date IS NOT NULL THEN
        try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INT) * 60
                + try_cast(part.sign || part.minutes AS INT),
            0
        ))
    END AS updated_utc,
    date_trunc('month', updated_utc) <> date_trunc('month', event_date) AS month_differs
FROM parts
