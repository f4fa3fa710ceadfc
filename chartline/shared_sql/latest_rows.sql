-- Each identified event's latest row, with the sets of its non-null codes and complaint ids.
SELECT
    *,
    coalesce(list_distinct([x.chapter.code FOR x IN event.diagnosis]), []) AS chapters,
    coalesce(list_distinct([x.block.code FOR x IN event.diagnosis]), []) AS blocks,
    coalesce(list_distinct([x.leaf.code FOR x IN event.diagnosis]), []) AS leaves,
    coalesce(list_distinct([x.id FOR x IN event.complaints]), []) AS complaint_ids
FROM dated_rows
WHERE eventId IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY eventId ORDER BY event_date DESC, updatedAt DESC, delivery_id DESC
)
