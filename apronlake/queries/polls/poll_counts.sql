SELECT
    response_id,
    feed_id,
    polled_at,
    outcome,
    if(outcome = 'sent', json_array_length(document, '$.arrivals'), 0)::BIGINT AS rows_published
FROM ${poll_outcomes}
