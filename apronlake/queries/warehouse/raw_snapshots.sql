-- The raw table on a UTC clock and without non-finite delays. To run the models on other
-- snapshots, define them as a common table expression named raw_arrivals.
SELECT * REPLACE (
    make_timestamp(epoch_us(scheduled_arrival_utc)) AS scheduled_arrival_utc,
    make_timestamp(epoch_us(revised_arrival_utc)) AS revised_arrival_utc,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at,
    if(isfinite(delay_minutes), delay_minutes, NULL) AS delay_minutes
)
FROM raw_arrivals
