SELECT * EXCLUDE (delivery_id, landed_at, event_date)
FROM (SELECT DISTINCT ON (delivery_id) * FROM flat_rows WHERE ano = 2024 AND mes = 3)
UNION ALL BY NAME
SELECT * EXCLUDE (event_date) FROM dated_records WHERE (ano = 2024 AND mes = 3) IS NOT TRUE
