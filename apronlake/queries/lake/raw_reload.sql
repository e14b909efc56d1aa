SELECT * EXCLUDE (file_id, line_no, line_text, committed_at, document, bad_field, reason)
FROM ${checked_lines}
WHERE reason IS NULL
