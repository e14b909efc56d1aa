-- Every response with its outcome, and its body as JSON where that is valid.
SELECT
    response_id,
    feed_id,
    make_timestamp(epoch_us(polled_at)) AS polled_at,
    document,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN http_status = 204 THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_array_length(document, '$.arrivals') > 0 THEN 'sent'
        ELSE 'empty'
    END AS outcome
FROM (SELECT *, try_cast(body AS JSON) AS document FROM poll_responses)
