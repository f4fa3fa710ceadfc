-- Every feed row as the 19 report columns, followed by what orders versions.
SELECT
    eventId, tenantId, ano, mes, eventTypeName,
    event.resolution.name AS resolution_name,
    event.severity.name AS severity_name,
    event.diagnosis[1].chapter.code AS diagnosis_chapter_code,
    event.diagnosis[1].chapter.title AS diagnosis_chapter_title,
    event.diagnosis[1].block.code AS diagnosis_block_code,
    event.diagnosis[1].block.title AS diagnosis_block_title,
    event.diagnosis[1].leaf.code AS diagnosis_leaf_code,
    event.diagnosis[1].leaf.title AS diagnosis_leaf_title,
    event.diagnosticHypothesis[1].chapter.code AS diagnosticHypothesis_chapter_code,
    event.diagnosticHypothesis[1].chapter.title AS diagnosticHypothesis_chapter_title,
    event.diagnosticHypothesis[1].block.code AS diagnosticHypothesis_block_code,
    event.diagnosticHypothesis[1].block.title AS diagnosticHypothesis_block_title,
    event.diagnosticHypothesis[1].leaf.code AS diagnosticHypothesis_leaf_code,
    event.diagnosticHypothesis[1].leaf.title AS diagnosticHypothesis_leaf_title,
    event_date, updatedAt, delivery_id
FROM dated_rows
