WITH first_codes AS (
    SELECT
        eventId, tenantId, ano, mes, eventTypeName, resolution_name, severity_name,
        nullif(string_split(COLUMNS('.*_code$'), ', ')[1], '') AS '\0',
        event_date, updatedAt
    FROM dated_records
    WHERE mes = 3
),
titled AS (
    SELECT
        *,
        (SELECT min(chapter_title) FROM code_book
            WHERE chapter_code = diagnosis_chapter_code)
            AS diagnosis_chapter_title,
        (SELECT min(block_title) FROM code_book
            WHERE block_code = diagnosis_block_code)
            AS diagnosis_block_title,
        (SELECT min(leaf_title) FROM code_book
            WHERE leaf_code = diagnosis_leaf_code)
            AS diagnosis_leaf_title,
        (SELECT min(chapter_title) FROM code_book
            WHERE chapter_code = diagnosticHypothesis_chapter_code)
            AS diagnosticHypothesis_chapter_title,
        (SELECT min(block_title) FROM code_book
            WHERE block_code = diagnosticHypothesis_block_code)
            AS diagnosticHypothesis_block_title,
        (SELECT min(leaf_title) FROM code_book
            WHERE leaf_code = diagnosticHypothesis_leaf_code)
            AS diagnosticHypothesis_leaf_title
    FROM first_codes
)
SELECT * EXCLUDE (event_date, updatedAt)
FROM titled
QUALIFY tenantId = 33 AND 1 = row_number() OVER (
    PARTITION BY eventId
    ORDER BY
        event_date DESC, updatedAt DESC, tenantId DESC, eventTypeName DESC, resolution_name DESC,
        severity_name DESC, diagnosis_chapter_code DESC, diagnosis_chapter_title DESC,
        diagnosis_block_code DESC, diagnosis_block_title DESC, diagnosis_leaf_code DESC,
        diagnosis_leaf_title DESC, diagnosticHypothesis_chapter_code DESC,
        diagnosticHypothesis_chapter_title DESC, diagnosticHypothesis_block_code DESC,
        diagnosticHypothesis_block_title DESC, diagnosticHypothesis_leaf_code DESC,
        diagnosticHypothesis_leaf_title DESC
)
