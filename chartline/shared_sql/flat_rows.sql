-- Every feed row flattened, with its date and month.
SELECT
    delivery_id, landed_at, eventId, tenantId, updatedAt, eventTypeName,
    event.recordAppointmentType.id AS recordAppointmentType_id,
    event.recordAppointmentType.name AS recordAppointmentType_name,
    event.resolution.id AS resolution_id,
    event.resolution.name AS resolution_name,
    event.severity.id AS severity_id,
    event.severity.name AS severity_name,
    coalesce(array_to_string([x.id FOR x IN event.complaints], ', '), '') AS complaints_id,
    coalesce(array_to_string([x.name FOR x IN event.complaints], ', '), '') AS complaints_name,
    string_split(coalesce(array_to_string([x.book FOR x IN d], ', '), no_d), ', ')[1]
        AS diagnosis_book,
    try_cast(regexp_extract(
        string_split(array_to_string([x.version FOR x IN d], ', '), ',')[1],
        '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1
    ) AS INT) AS diagnosis_version,
    coalesce(array_to_string([x.chapter.code FOR x IN d], ', '), no_d)
        AS diagnosis_chapter_code,
    coalesce(array_to_string([x.chapter.title FOR x IN d], ', '), no_d)
        AS diagnosis_chapter_title,
    coalesce(array_to_string([x.block.code FOR x IN d], ', '), no_d)
        AS diagnosis_block_code,
    coalesce(array_to_string([x.block.title FOR x IN d], ', '), no_d)
        AS diagnosis_block_title,
    coalesce(array_to_string([x.leaf.code FOR x IN d], ', '), no_d)
        AS diagnosis_leaf_code,
    coalesce(array_to_string([x.leaf.title FOR x IN d], ', '), no_d)
        AS diagnosis_leaf_title,
    string_split(coalesce(array_to_string([x.book FOR x IN h], ', '), no_h), ',')[1]
        AS diagnosticHypothesis_book,
    try_cast(regexp_extract(
        string_split(array_to_string([x.version FOR x IN h], ', '), ',')[1],
        '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1
    ) AS INT) AS diagnosticHypothesis_version,
    coalesce(array_to_string([x.chapter.code FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_chapter_code,
    coalesce(array_to_string([x.chapter.title FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_chapter_title,
    coalesce(array_to_string([x.block.code FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_block_code,
    coalesce(array_to_string([x.block.title FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_block_title,
    coalesce(array_to_string([x.leaf.code FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_leaf_code,
    coalesce(array_to_string([x.leaf.title FOR x IN h], ', '), no_h)
        AS diagnosticHypothesis_leaf_title,
    event_date, ano, mes
FROM (
    SELECT
        *,
        event.diagnosis AS d,
        event.diagnosticHypothesis AS h,
        CASE WHEN d IS NOT NULL THEN '' END AS no_d,
        CASE WHEN h IS NOT NULL THEN '' END AS no_h
    FROM dated_rows
)
