WITH RECURSIVE
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS events
    FROM (SELECT eventId, unnest(leaves) AS code FROM latest_rows)
),
links AS (
    SELECT a.code, b.code AS partner
    FROM mentions AS a JOIN mentions AS b ON a.eventId = b.eventId AND a.code <> b.code
    GROUP BY a.code, b.code, a.events, b.events
    HAVING count(*) >= 2 AND count(*) * 50 >= a.events + b.events - count(*)
),
reached (code, origin) AS (
    SELECT DISTINCT code, code FROM mentions
    UNION
    SELECT partner, origin FROM reached JOIN links USING (code) WHERE origin < partner
)
SELECT
    code AS leaf_code,
    events,
    (SELECT count(*) FROM links WHERE links.code = codes.code) AS links,
    cluster_code,
    count(*) OVER (PARTITION BY cluster_code) AS cluster_size
FROM (SELECT DISTINCT code, events FROM mentions) AS codes
JOIN (SELECT code, min(origin) AS cluster_code FROM reached GROUP BY code) USING (code)
