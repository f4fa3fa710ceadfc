SELECT * EXCLUDE (delivery_id, landed_at, event_date, ano, mes)
FROM (SELECT * FROM flat_rows UNION ALL BY NAME SELECT * FROM dated_records)
WHERE eventId IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY eventId
    ORDER BY
        event_date DESC, updatedAt DESC, delivery_id DESC, tenantId DESC, eventTypeName DESC,
        recordAppointmentType_id DESC, recordAppointmentType_name DESC, resolution_id DESC,
        resolution_name DESC, severity_id DESC, severity_name DESC, complaints_id DESC,
        complaints_name DESC, diagnosis_book DESC, diagnosis_version DESC,
        diagnosis_chapter_code DESC, diagnosis_chapter_title DESC, diagnosis_block_code DESC,
        diagnosis_block_title DESC, diagnosis_leaf_code DESC, diagnosis_leaf_title DESC,
        diagnosticHypothesis_book DESC, diagnosticHypothesis_version DESC,
        diagnosticHypothesis_chapter_code DESC, diagnosticHypothesis_chapter_title DESC,
        diagnosticHypothesis_block_code DESC, diagnosticHypothesis_block_title DESC,
        diagnosticHypothesis_leaf_code DESC, diagnosticHypothesis_leaf_title DESC
)
