WITH committed AS MATERIALIZED (SELECT * FROM lake_lines SEMI JOIN lake_commits USING (file_id))
SELECT file_id, line_no, line_text
FROM (
    -- Check every line as if its file had been committed.
    WITH lake_commits AS (SELECT DISTINCT file_id, NULL::TIMESTAMP AS committed_at FROM lake_lines)
    SELECT * FROM ${checked_lines}
)
WHERE reason IS NULL AND line_text NOT IN (SELECT line_text FROM committed)
