WITH layers AS (
    (WITH raw_arrivals AS ${topic_snapshots} SELECT 'topic' AS layer, * FROM ${stage_arrivals})
    UNION ALL
    (WITH raw_arrivals AS ${raw_reload} SELECT 'lake', * FROM ${stage_arrivals})
    UNION ALL
    SELECT 'raw', * FROM ${stage_arrivals}
),
per_key AS (
    SELECT
        ingested_date,
        count(*) FILTER (layer = 'topic') AS in_topic,
        count(*) FILTER (layer = 'lake') AS in_lake,
        count(*) FILTER (layer = 'raw') AS in_raw
    FROM layers
    GROUP BY ingested_date, flight_number, scheduled_arrival_utc, ingested_at
)
SELECT
    ingested_date,
    sum(in_topic)::BIGINT AS topic_rows,
    sum(in_lake)::BIGINT AS lake_rows,
    sum(in_raw)::BIGINT AS raw_rows,
    sum(greatest(in_topic - in_lake, 0))::BIGINT AS missing_in_lake,
    sum(greatest(in_lake - in_topic, 0))::BIGINT AS extra_in_lake,
    sum(greatest(in_lake - in_raw, 0))::BIGINT AS missing_in_raw,
    sum(greatest(in_raw - in_lake, 0))::BIGINT AS extra_in_raw
FROM per_key
GROUP BY ALL
