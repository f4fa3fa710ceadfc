SELECT
    own.tenantId, own.chapter_code, own.ano, own.mes, own.events,
    coalesce(max(other.events) FILTER ((own.ano - other.ano) * 12 + own.mes - other.mes = 1), 0)
        AS previous_month,
    coalesce(max(other.events) FILTER (other.ano = own.ano - 1 AND other.mes = own.mes), 0)
        AS previous_year,
    sum(other.events) FILTER (other.ano = own.ano AND other.mes <= own.mes)::BIGINT AS year_to_date,
    own.events / nullif(previous_month, 0) AS month_ratio
FROM monthly_chapters AS own
JOIN monthly_chapters AS other
    ON other.tenantId IS NOT DISTINCT FROM own.tenantId AND other.chapter_code = own.chapter_code
GROUP BY own.tenantId, own.chapter_code, own.ano, own.mes, own.events
