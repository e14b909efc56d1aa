SELECT
    final_airline AS airline_icao,
    len([
        e FOR e IN [0, 15, 30, 60, 120] IF ingested_at + to_minutes(e) < scheduled_arrival_utc
    ])::INT AS lead_band,
    count(*) AS estimates,
    avg(estimate - final_delay) AS mean_error_minutes,
    avg(abs(estimate - final_delay)) AS mean_abs_error_minutes
FROM ${settled_estimates}
GROUP BY ALL
