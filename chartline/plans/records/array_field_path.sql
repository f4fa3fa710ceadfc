SELECT
    delivery_id,
    eventId,
    [x.id FOR x IN event.complaints] AS complaints_id,
    [x.name FOR x IN event.complaints] AS complaints_name,
    [x.book FOR x IN event.diagnosis] AS diagnosis_book,
    [x.version FOR x IN event.diagnosis] AS diagnosis_version,
    [x.chapter.code FOR x IN event.diagnosis] AS diagnosis_chapter_code,
    [x.chapter.title FOR x IN event.diagnosis] AS diagnosis_chapter_title,
    [x.block.code FOR x IN event.diagnosis] AS diagnosis_block_code,
    [x.block.title FOR x IN event.diagnosis] AS diagnosis_block_title,
    [x.leaf.code FOR x IN event.diagnosis] AS diagnosis_leaf_code,
    [x.leaf.title FOR x IN event.diagnosis] AS diagnosis_leaf_title,
    [x.book FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_book,
    [x.version FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_version,
    [x.chapter.code FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_chapter_code,
    [x.chapter.title FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_chapter_title,
    [x.block.code FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_block_code,
    [x.block.title FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_block_title,
    [x.leaf.code FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_leaf_code,
    [x.leaf.title FOR x IN event.diagnosticHypothesis] AS diagnosticHypothesis_leaf_title
FROM timeline_events
