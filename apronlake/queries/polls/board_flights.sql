-- One row per element of a board's flights.
SELECT
    board_id,
    make_timestamp(epoch_us(polled_at)) AS polled_at,
    interval_seconds,
    generate_subscripts(flights, 1)::INT AS flight_pos,
    unnest(flights) AS flight
FROM flight_boards
