-- The hours that the forecast covers, with their actual number of delayed flights.
SELECT hour_start, count(scheduled_arrival_utc) AS delayed_flights
FROM (SELECT TIMESTAMP '2026-03-16' + to_hours(range) AS hour_start FROM range(336))
LEFT JOIN ${delayed_arrivals} ON date_trunc('hour', scheduled_arrival_utc) = hour_start
GROUP BY ALL
