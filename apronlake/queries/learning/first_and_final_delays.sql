-- The flights that the final-delay model is tried out on, with the two delays that it relates.
SELECT
    flight_number,
    scheduled_arrival_utc,
    arg_min(estimate, ingested_at) AS first_estimate_minutes,
    final_delay AS final_delay_minutes
FROM ${settled_estimates}
WHERE scheduled_arrival_utc >= TIMESTAMP '2026-03-16'
GROUP BY ALL
