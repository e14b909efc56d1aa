SELECT
    regexp_replace(flight_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS flight_number,
    lower(COLUMNS('^status')),
    airline_name, airline_icao, origin_name, origin_icao,
    COLUMNS('_utc$'), delay_minutes, ingested_at,
    ingested_at::DATE AS ingested_date,
    scheduled_arrival_utc::DATE AS scheduled_arrival_date,
    hour(scheduled_arrival_utc) AS scheduled_arrival_hour
FROM ${raw_snapshots}
