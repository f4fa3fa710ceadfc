WITH RECURSIVE
chains (leaf_code, current_code, hops) AS (
    SELECT leaf_code, leaf_code, 0 FROM code_book WHERE replaced_by IS NULL
    UNION ALL
    SELECT code_book.leaf_code, current_code, hops + 1
    FROM chains JOIN code_book ON replaced_by = chains.leaf_code
),
mentions AS (
    SELECT
        eventId,
        unnest(range(len(event.diagnosis)))::INT AS pos,
        unnest([x.leaf.code FOR x IN event.diagnosis]) AS leaf_code
    FROM latest_rows
)
SELECT
    eventId, pos, leaf_code,
    CASE
        WHEN hops = 0 THEN 'current'
        WHEN hops > 0 THEN 'recoded'
        WHEN leaf_code IN (SELECT leaf_code FROM code_book) THEN 'broken'
        ELSE 'unknown'
    END AS status,
    current_code, hops
FROM mentions LEFT JOIN chains USING (leaf_code)
WHERE leaf_code IS NOT NULL
