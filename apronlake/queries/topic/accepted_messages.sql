-- The fields of every accepted message, with the time at which it was appended.
SELECT appended_at, unnest(${message_fields})
FROM ${message_documents}
WHERE accepted
