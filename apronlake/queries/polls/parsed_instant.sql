-- An expression: the column "text" read as an ISO-8601 instant in UTC, or null.
CASE
    WHEN regexp_full_match(
        text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
    ) AND NOT starts_with(text, '0000')
    THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_hours(coalesce(try_cast(regexp_extract(text, '([+-]\d\d):\d\d$', 1) AS INT), 0))
        - to_minutes(
            coalesce(try_cast(regexp_replace(text, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0)
        )
END
