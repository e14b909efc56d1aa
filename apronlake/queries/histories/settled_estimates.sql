-- Every estimate of a flight that has arrived, with that flight's final delay and airline.
SELECT
    flight_number,
    scheduled_arrival_utc,
    ingested_at,
    delay_minutes AS estimate,
    first(delay_minutes) OVER newest AS final_delay,
    first(airline_icao) OVER newest AS final_airline
FROM ${observations}
WINDOW newest AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at DESC)
QUALIFY first(status) OVER newest = 'arrived'
    AND final_delay IS NOT NULL
    AND status IN ('expected', 'delayed')
    AND estimate IS NOT NULL
