SELECT
    tenantId,
    count(*) AS rows_before,
    count(*) FILTER (closed_on IS NULL OR closed_on > DATE '2024-06-15') AS rows_after,
    rows_before - rows_after AS rows_removed
FROM stored_records LEFT JOIN tenants USING (tenantId)
GROUP BY tenantId
