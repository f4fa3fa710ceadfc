WITH winners AS (
    SELECT
        tenantId, ano, mes,
        diagnosis_chapter_code AS chapter,
        diagnosis_block_code AS block,
        diagnosis_leaf_code AS leaf
    FROM report_rows
    WHERE eventId IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, mes, eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    ) = 1
),
leaves AS (
    SELECT *, count(chapter || block || leaf) OVER same >= 5 AS by_leaf
    FROM winners
    WHERE tenantId IS NOT NULL
    WINDOW same AS (PARTITION BY tenantId, ano, mes, chapter, block, leaf)
),
blocks AS (
    SELECT *, count(chapter || block) OVER same >= 5 AS by_block
    FROM leaves
    WINDOW same AS (PARTITION BY tenantId, ano, mes, chapter, block, by_leaf)
),
chapters AS (
    SELECT *, count(chapter) OVER same >= 5 AS by_chapter
    FROM blocks
    WINDOW same AS (PARTITION BY tenantId, ano, mes, chapter, by_block)
)
SELECT
    tenantId, ano, mes,
    CASE WHEN by_leaf THEN 'leaf' WHEN by_block THEN 'block' WHEN by_chapter THEN 'chapter'
        ELSE 'other' END AS level,
    CASE WHEN by_chapter THEN chapter END AS chapter_code,
    CASE WHEN by_block THEN block END AS block_code,
    CASE WHEN by_leaf THEN leaf END AS leaf_code,
    count(*) AS events
FROM chapters
GROUP BY ALL
HAVING count(*) >= 5
