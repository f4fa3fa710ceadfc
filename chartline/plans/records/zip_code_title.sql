SELECT
    delivery_id, eventId, tenantId,
    [{'code': x.chapter.code, 'title': x.chapter.title} FOR x IN event.diagnosis]
        AS diagnosis_chapter,
    [{'code': x.block.code, 'title': x.block.title} FOR x IN event.diagnosis]
        AS diagnosis_block,
    [{'code': x.leaf.code, 'title': x.leaf.title} FOR x IN event.diagnosis]
        AS diagnosis_leaf,
    [{'code': x.chapter.code, 'title': x.chapter.title} FOR x IN event.diagnosticHypothesis]
        AS diagnosticHypothesis_chapter,
    [{'code': x.block.code, 'title': x.block.title} FOR x IN event.diagnosticHypothesis]
        AS diagnosticHypothesis_block,
    [{'code': x.leaf.code, 'title': x.leaf.title} FOR x IN event.diagnosticHypothesis]
        AS diagnosticHypothesis_leaf
FROM timeline_events
