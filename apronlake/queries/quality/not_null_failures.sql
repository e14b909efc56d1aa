SELECT
    model, column_name, flight_number, scheduled_arrival_utc, origin_icao, origin_name,
    ingested_at, total_flights
FROM ${not_null_checks}
JOIN ${model_rows} USING (model)
WHERE CASE column_name
    WHEN 'flight_number' THEN flight_number IS NULL
    WHEN 'ingested_at' THEN ingested_at IS NULL
    WHEN 'scheduled_arrival_utc' THEN scheduled_arrival_utc IS NULL
    WHEN 'origin_icao' THEN origin_icao IS NULL
    WHEN 'scheduled_arrival_date' THEN scheduled_arrival_date IS NULL
END
