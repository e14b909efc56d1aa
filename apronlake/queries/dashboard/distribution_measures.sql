-- An aggregate expression: what the distribution tiles show of a group of flights.
{
    total_flights: count(*),
    delayed_flights: count(*) FILTER (status_bucket = 'delayed'),
    avg_delay_minutes: round(100 * avg(delay_minutes)) / 100 + 0.0,
    max_delay_minutes: round(100 * max(delay_minutes)) / 100 + 0.0
}
