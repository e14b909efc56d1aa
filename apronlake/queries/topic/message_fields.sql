-- An expression: the declared fields of the JSON object in the column "document", as a struct.
{
    flight_number: document ->> 'flight_number',
    status: document ->> 'status',
    airline_name: document ->> 'airline_name',
    origin_name: document ->> 'origin_name',
    scheduled_arrival_utc: document ->> 'scheduled_arrival_utc',
    revised_arrival_utc: document ->> 'revised_arrival_utc',
    origin_icao: document ->> 'origin_icao',
    airline_icao: document ->> 'airline_icao',
    delay_minutes: CASE
        WHEN json_type(document, '$.delay_minutes') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(document ->> 'delay_minutes' AS DOUBLE))
        THEN try_cast(document ->> 'delay_minutes' AS DOUBLE)
    END,
    status_bucket: document ->> 'status_bucket',
    ingested_at: document ->> 'ingested_at'
}
