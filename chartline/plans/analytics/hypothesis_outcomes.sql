WITH suspicions AS (
    SELECT
        leaves,
        unnest(list_distinct([x.leaf.code FOR x IN event.diagnosticHypothesis])) AS leaf_code
    FROM latest_rows
),
totals AS (
    SELECT
        leaf_code,
        count(*) AS raised,
        count(*) FILTER (len(leaves) > 0) AS diagnosed,
        count(*) FILTER (list_contains(leaves, leaf_code)) AS confirmed
    FROM suspicions
    GROUP BY leaf_code
),
alternatives AS (
    SELECT leaf_code, alternative_code, count(*) AS events
    FROM (
        SELECT leaf_code, unnest(leaves) AS alternative_code
        FROM suspicions
        WHERE NOT list_contains(leaves, leaf_code)
    )
    GROUP BY leaf_code, alternative_code
    QUALIFY 1 = row_number() OVER (PARTITION BY leaf_code ORDER BY count(*) DESC, alternative_code)
)
SELECT
    totals.*,
    confirmed / nullif(diagnosed, 0) AS confirmation_rate,
    alternative_code,
    coalesce(events, 0) AS alternative_events
FROM totals LEFT JOIN alternatives USING (leaf_code)
