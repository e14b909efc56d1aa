WITH RECURSIVE usage AS (
    SELECT upper(origin_icao) AS code, lower(origin_name) AS name, ingested_at
    FROM (
        SELECT
            regexp_replace(COLUMNS('^origin_'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            ingested_at
        FROM ${raw_snapshots}
    )
    WHERE origin_icao <> ''
),
codes AS (
    SELECT code, count(*) AS snapshots, max(ingested_at) AS last_seen_at FROM usage GROUP BY code
),
named AS (SELECT DISTINCT code, name FROM usage WHERE name <> ''),
reachable (code, other) AS (
    SELECT code, code FROM codes
    UNION
    SELECT reachable.code, there.code
    FROM reachable
    JOIN named AS here ON here.code = reachable.other
    JOIN named AS there ON there.name = here.name
)
SELECT
    own.code AS origin_icao,
    first(member.code ORDER BY member.last_seen_at DESC NULLS LAST, member.code) AS current_icao,
    count(*) AS group_size,
    own.snapshots,
    own.last_seen_at
FROM codes AS own
JOIN reachable ON reachable.code = own.code
JOIN codes AS member ON member.code = reachable.other
GROUP BY ALL
