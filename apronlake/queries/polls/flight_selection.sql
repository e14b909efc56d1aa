SELECT
    board_id,
    flight_pos,
    flight.number AS flight_number,
    flight.status AS provider_status,
    flight.airline.icao AS airline_icao,
    flight.departure.airport.icao AS origin_icao,
    flight.is_cargo IS TRUE AS is_cargo,
    flight.is_private IS TRUE AS is_private
FROM ${board_flights}
WHERE flight.direction = 'Arrival' AND flight.is_codeshare IS NOT TRUE
