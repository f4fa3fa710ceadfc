-- Every stored record with the date that its updatedAt starts with.
SELECT *, year(event_date)::INT AS ano, month(event_date)::INT AS mes
FROM (
    SELECT
        *,
        CASE WHEN updatedAt NOT LIKE '0000%' THEN
            try_cast(regexp_extract(updatedAt, '^(\d{4}-\d\d?-\d\d?)(\D|$)', 1) AS DATE)
        END AS event_date
    FROM stored_records
)
