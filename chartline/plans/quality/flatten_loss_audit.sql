WITH lists AS (
    SELECT
        *,
        [x.book FOR x IN conditions IF x.book IS NOT NULL] AS books,
        flatten([
            [
                x.chapter.code, x.chapter.title, x.block.code, x.block.title,
                x.leaf.code, x.leaf.title
            ]
            FOR x IN conditions
        ]) AS texts
    FROM delivery_sides
),
checks AS (
    SELECT
        delivery_id,
        side,
        unnest([
            CASE WHEN list_unique(books) > 1 THEN 'mixed_books' END,
            CASE WHEN list_unique([x.version FOR x IN conditions]) > 1 THEN 'mixed_versions' END,
            CASE WHEN contains(books[1], if(side = 'diagnosis', ', ', ',')) THEN 'book_cut' END,
            CASE WHEN len([t FOR t IN texts IF contains(t, ', ')]) > 0
                THEN 'separator_in_value' END,
            CASE WHEN len([t FOR t IN texts IF t IS NULL]) > 0 THEN 'skipped_value' END
        ]) AS loss,
        eventId,
        len(conditions)::INT AS elements
    FROM lists
)
SELECT * FROM checks WHERE loss IS NOT NULL
