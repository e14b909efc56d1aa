-- The rows of a relation named "decoded", with the three times parsed.
SELECT * REPLACE (
    (SELECT ${parsed_instant} FROM (SELECT decoded.scheduled_arrival_utc AS text))
        AS scheduled_arrival_utc,
    (SELECT ${parsed_instant} FROM (SELECT decoded.revised_arrival_utc AS text))
        AS revised_arrival_utc,
    (SELECT ${parsed_instant} FROM (SELECT decoded.ingested_at AS text)) AS ingested_at
)
FROM decoded
