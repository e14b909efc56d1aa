SELECT
    * EXCLUDE (appended_at),
    count(*) FILTER (appended_at < TIMESTAMP '2026-04-10') AS copies_before_stop,
    count(*) AS copies
FROM ${accepted_messages}
GROUP BY ALL
