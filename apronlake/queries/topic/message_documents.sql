-- Every message with its payload as JSON, where that is valid.
SELECT *, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS accepted
FROM (
    SELECT
        message_id,
        make_timestamp(epoch_us(appended_at)) AS appended_at,
        payload,
        try_cast(payload AS JSON) AS document
    FROM topic_messages
)
