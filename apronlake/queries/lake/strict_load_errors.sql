SELECT file_id, line_no, reason, bad_field, line_text
FROM ${checked_lines}
WHERE reason IS NOT NULL
