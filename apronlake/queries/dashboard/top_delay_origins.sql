SELECT
    (row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, origin_icao NULLS LAST))::INT
        AS place,
    *
FROM ${delay_by_origin}
QUALIFY place <= 10
