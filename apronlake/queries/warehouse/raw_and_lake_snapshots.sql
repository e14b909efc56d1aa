-- The raw table together with the lake's good lines.
SELECT * FROM ${raw_snapshots}
UNION ALL BY NAME
SELECT * EXCLUDE (ingested_date) FROM ${raw_reload}
