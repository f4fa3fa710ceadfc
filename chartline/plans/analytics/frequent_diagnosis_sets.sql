WITH RECURSIVE
diagnosed AS (
    SELECT leaves, count(*) OVER () AS total FROM latest_rows WHERE len(leaves) > 0
),
grown (items, leaves, total, events) AS (
    SELECT []::VARCHAR[], leaves, total, total FROM diagnosed
    UNION ALL
    SELECT list_append(items, code), leaves, total, count(*) OVER (PARTITION BY items, code) AS n
    FROM (SELECT *, unnest(leaves) AS code FROM grown)
    WHERE len(items) = 0 OR code > items[-1]
    QUALIFY n >= 3 AND n * 2000 >= total
)
SELECT DISTINCT
    array_to_string(items, ', ') AS codes,
    len(items)::INT AS set_size,
    events,
    events / total AS support
FROM grown
WHERE len(items) >= 2
