-- An aggregate expression: what the trend tiles show of a group of flights.
{
    total_flights: count(*),
    delayed_flights: count(*) FILTER (status_bucket = 'delayed'),
    avg_delay_minutes: round(100 * avg(delay_minutes)) / 100 + 0.0,
    avg_delayed_flight_minutes:
        round(100 * avg(delay_minutes) FILTER (status_bucket = 'delayed')) / 100 + 0.0
}
