-- The columns that must have a value.
SELECT *
FROM (
    VALUES
        ('stage_arrivals', 'flight_number'),
        ('stage_arrivals', 'ingested_at'),
        ('latest_arrivals', 'flight_number'),
        ('latest_arrivals', 'scheduled_arrival_utc'),
        ('recent_arrivals', 'flight_number'),
        ('delay_distribution', 'origin_icao'),
        ('delay_trend', 'scheduled_arrival_date')
) AS checks (model, column_name)
