WITH judged AS (
    SELECT
        tenantId, ano, mes,
        len([x FOR x IN d IF coalesce(x.chapter.code, x.block.code, x.leaf.code) NOTNULL]) > 0
            AS diagnosed,
        len([x FOR x IN h IF coalesce(x.chapter.code, x.block.code, x.leaf.code) NOTNULL]) > 0
            AS suspected,
        CASE
            WHEN list_has_any([x.leaf.code FOR x IN d], [x.leaf.code FOR x IN h]) THEN 'leaf'
            WHEN list_has_any([x.block.code FOR x IN d], [x.block.code FOR x IN h]) THEN 'block'
            WHEN list_has_any([x.chapter.code FOR x IN d], [x.chapter.code FOR x IN h])
                THEN 'chapter'
            WHEN diagnosed AND suspected THEN 'different'
            WHEN diagnosed THEN 'diagnosis_only'
            WHEN suspected THEN 'hypothesis_only'
            ELSE 'uncoded'
        END AS agreement
    FROM (SELECT *, event.diagnosis AS d, event.diagnosticHypothesis AS h FROM latest_rows)
)
SELECT *, events / sum(events) OVER (PARTITION BY tenantId, ano, mes) AS share
FROM (SELECT tenantId, ano, mes, agreement, count(*) AS events FROM judged GROUP BY ALL)
