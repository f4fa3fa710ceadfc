WITH winners AS (
    SELECT *, event.diagnosis AS d, event.diagnosticHypothesis AS h
    FROM dated_rows
    WHERE mes = 3
    QUALIFY tenantId = 33 AND 1 = row_number() OVER (
        PARTITION BY eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
    )
),
by_diagnosis AS (
    SELECT *, unnest(CASE WHEN len(d) > 0 THEN range(len(d)) ELSE [NULL] END) AS i FROM winners
),
by_both AS (
    SELECT *, unnest(CASE WHEN len(h) > 0 THEN range(len(h)) ELSE [NULL] END) AS j FROM by_diagnosis
)
SELECT
    eventId, tenantId, ano, mes, eventTypeName,
    event.resolution.name AS resolution_name,
    event.severity.name AS severity_name,
    d[i + 1].chapter.code AS diagnosis_chapter_code,
    d[i + 1].chapter.title AS diagnosis_chapter_title,
    d[i + 1].block.code AS diagnosis_block_code,
    d[i + 1].block.title AS diagnosis_block_title,
    d[i + 1].leaf.code AS diagnosis_leaf_code,
    d[i + 1].leaf.title AS diagnosis_leaf_title,
    h[j + 1].chapter.code AS diagnosticHypothesis_chapter_code,
    h[j + 1].chapter.title AS diagnosticHypothesis_chapter_title,
    h[j + 1].block.code AS diagnosticHypothesis_block_code,
    h[j + 1].block.title AS diagnosticHypothesis_block_title,
    h[j + 1].leaf.code AS diagnosticHypothesis_leaf_code,
    h[j + 1].leaf.title AS diagnosticHypothesis_leaf_title,
    i::INT AS diagnosis_pos,
    j::INT AS hypothesis_pos
FROM by_both
