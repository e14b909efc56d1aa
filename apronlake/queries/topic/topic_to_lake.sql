SELECT * EXCLUDE (appended_at)
FROM ${accepted_messages}
