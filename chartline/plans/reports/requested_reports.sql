WITH wanted AS (
    SELECT DISTINCT
        tenantId AS tenant, ano AS in_year, mes AS in_month,
        printf('%d-%s/%02d-%s', tenantId, slug, mes, coalesce(ano::VARCHAR, 'all')) AS folder
    FROM report_requests JOIN tenants USING (tenantId)
    WHERE mes BETWEEN 1 AND 12
),
winners AS (
    SELECT *, ano AS won_in
    FROM report_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ano, mes, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
    UNION ALL
    SELECT *, NULL
    FROM report_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mes, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
)
SELECT folder, winners.* EXCLUDE (event_date, updatedAt, delivery_id, won_in)
FROM winners
JOIN wanted ON tenantId = tenant AND mes = in_month AND won_in IS NOT DISTINCT FROM in_year
