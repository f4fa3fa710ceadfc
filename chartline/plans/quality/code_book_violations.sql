WITH checked AS (
    SELECT
        delivery_id, tenantId, side, x.leaf.code AS code,
        CASE
            WHEN entry.leaf_code IS NULL
                AND upper(trim(x.leaf.code, ' ')) IN (SELECT leaf_code FROM code_book)
                THEN 'misspelled'
            WHEN entry.leaf_code IS NULL THEN 'unknown'
            WHEN x.chapter.code <> chapter_code OR x.block.code <> block_code THEN 'wrong_parent'
            WHEN x.leaf.title <> leaf_title THEN 'wrong_title'
            WHEN replaced_by IS NOT NULL THEN 'retired'
        END AS problem
    FROM (SELECT *, unnest(conditions) AS x FROM delivery_sides)
    LEFT JOIN code_book AS entry ON entry.leaf_code = x.leaf.code
    WHERE x.leaf.code IS NOT NULL
)
SELECT
    side, code AS leaf_code, problem,
    count(*) AS mentions,
    count(DISTINCT tenantId) AS tenants,
    min(delivery_id) AS example_delivery
FROM checked
WHERE problem IS NOT NULL
GROUP BY ALL
