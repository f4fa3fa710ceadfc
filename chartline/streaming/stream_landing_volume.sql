SELECT
    tenantId,
    date_trunc('hour', landed_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (event_date < landed_at::DATE - 1) AS late_rows,
    count(*) FILTER (event_date IS NULL) AS undated_rows
FROM dated_rows
GROUP BY ALL
