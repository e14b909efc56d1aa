SELECT
    model,
    kind AS "materialized",
    count(flights) AS row_count,
    coalesce(sum(flights), 0)::BIGINT AS total_flights,
    coalesce(sum(delayed), 0)::BIGINT AS delayed_flights
FROM (
    VALUES
        ('stage_arrivals', 'view'),
        ('latest_arrivals', 'view'),
        ('recent_arrivals', 'table'),
        ('delay_distribution', 'table'),
        ('delay_trend', 'table')
) AS models (model, kind)
LEFT JOIN ${model_rows} USING (model)
GROUP BY ALL
