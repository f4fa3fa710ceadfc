SELECT
    tenantId,
    x.leaf.code AS leaf_code,
    count(DISTINCT delivery_id) AS deliveries,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM (SELECT *, unnest(conditions) AS x FROM delivery_sides)
WHERE x.leaf.code IS NOT NULL AND x.leaf.code NOT IN (SELECT leaf_code FROM code_book)
GROUP BY ALL
