SELECT
    response_id,
    feed_id,
    polled_at,
    flight_pos,
    flight ->> '$.number' AS flight_number,
    flight ->> '$.status' AS provider_status,
    flight ->> '$.airline.name' AS airline_name,
    flight ->> '$.departure.airport.name' AS origin_name,
    flight ->> '$.arrival.scheduledTime.utc' AS scheduled_text,
    flight ->> '$.arrival.revisedTime.utc' AS revised_text,
    flight ->> '$.departure.airport.icao' AS origin_icao,
    flight ->> '$.airline.icao' AS airline_icao
FROM (
    SELECT *, generate_subscripts(flights, 1)::INT AS flight_pos, unnest(flights) AS flight
    FROM (
        SELECT * EXCLUDE (document), json_extract(document, '$.arrivals[*]') AS flights
        FROM ${poll_outcomes}
        WHERE outcome = 'sent'
    )
)
