-- The dated events of each tenant, month and diagnosis chapter.
SELECT tenantId, ano, mes, chapter_code, count(*) AS events
FROM (SELECT *, unnest(chapters) AS chapter_code FROM latest_rows WHERE event_date IS NOT NULL)
GROUP BY ALL
