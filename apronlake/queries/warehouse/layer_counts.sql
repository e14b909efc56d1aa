-- The records in each layer once the topic and all responses have passed under the 15-minute rule.
WITH published AS (
    SELECT * REPLACE (if(delay_minutes <= 15, 'on_time', status_bucket) AS status_bucket)
    FROM ${normalize_arrivals}
),
raw_arrivals AS (FROM published UNION ALL BY NAME FROM ${loadable_snapshots}),
counts AS (
    SELECT
        (SELECT count(*) FROM ${poll_counts} WHERE outcome NOT IN ('sent', 'empty')) AS failed_polls,
        (SELECT count(*) FROM topic_messages) + (SELECT count(*) FROM published) AS topic,
        (SELECT count(*) FROM ${rejected_messages}) AS rejected_messages,
        (SELECT count(*) FROM ${topic_to_lake}) + (SELECT count(*) FROM published) AS lake,
        (SELECT count(*) FROM raw_arrivals) AS raw_table
)
SELECT layer, row_count, NULL::BIGINT AS delayed_flights
FROM (
    UNPIVOT (SELECT *, lake - raw_table AS bad_lines FROM counts)
    ON COLUMNS(*) INTO NAME layer VALUE row_count
)
UNION ALL
SELECT model, row_count, delayed_flights FROM ${build_models}
