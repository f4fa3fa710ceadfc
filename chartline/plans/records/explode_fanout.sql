SELECT
    tenantId, ano, mes,
    count(*) AS deliveries,
    sum(d - 1)::BIGINT AS omitted_diagnoses,
    sum(h - 1)::BIGINT AS omitted_hypotheses,
    sum(d * h)::BIGINT AS aligned_rows,
    sum(pow(d * h, 6)) AS combinations
FROM (
    SELECT
        *,
        greatest(len(event.diagnosis), 1) AS d,
        greatest(len(event.diagnosticHypothesis), 1) AS h
    FROM single_deliveries
)
GROUP BY ALL
