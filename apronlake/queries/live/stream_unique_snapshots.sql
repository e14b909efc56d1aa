WITH raw_arrivals AS ${topic_snapshots}
SELECT DISTINCT * EXCLUDE (ingested_date, scheduled_arrival_date, scheduled_arrival_hour)
FROM ${stage_arrivals}
