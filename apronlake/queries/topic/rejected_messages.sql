SELECT
    message_id,
    appended_at,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN json_valid(payload) THEN 'not_object'
        ELSE 'not_json'
    END AS reason,
    payload
FROM ${message_documents}
WHERE NOT accepted
