-- The rows of all five models, each labelled with its model and the flights that it stands for.
SELECT
    *,
    coalesce(total_flights, 1) AS flights,
    coalesce(delayed_flights, (status_bucket = 'delayed')::INT, 0) AS delayed
FROM (
    SELECT 'stage_arrivals' AS model, * FROM ${stage_arrivals}
    UNION ALL BY NAME
    SELECT 'latest_arrivals' AS model, * FROM ${latest_arrivals}
    UNION ALL BY NAME
    SELECT 'recent_arrivals' AS model, * FROM ${recent_arrivals}
    UNION ALL BY NAME
    SELECT 'delay_distribution' AS model, * FROM ${delay_distribution}
    UNION ALL BY NAME
    SELECT 'delay_trend' AS model, * FROM ${delay_trend}
)
