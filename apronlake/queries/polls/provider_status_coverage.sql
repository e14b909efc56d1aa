SELECT
    provider_status,
    status,
    count(*) AS listings,
    count(*) - count(scheduled_text) AS missing_scheduled,
    count(*) - count(revised_text) AS missing_revised,
    count(scheduled_text) - count(scheduled_arrival_utc) AS unreadable_scheduled,
    count(revised_text) - count(revised_arrival_utc) AS unreadable_revised
FROM ${timed_listings}
GROUP BY ALL
