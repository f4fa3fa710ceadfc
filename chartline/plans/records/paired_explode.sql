WITH places AS (
    SELECT
        *,
        unnest(CASE WHEN len(conditions) > 0 THEN range(len(conditions)) ELSE [NULL] END) AS pos
    FROM delivery_sides
)
SELECT
    delivery_id, side, pos::INT AS pos, eventId, tenantId, x.book, x.version,
    x.chapter.code AS chapter_code, x.chapter.title AS chapter_title,
    x.block.code AS block_code, x.block.title AS block_title,
    x.leaf.code AS leaf_code, x.leaf.title AS leaf_title
FROM (SELECT *, conditions[pos + 1] AS x FROM places)
