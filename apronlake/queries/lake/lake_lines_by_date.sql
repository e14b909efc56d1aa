-- What compaction must put into each date's folder. How many files it uses is its own choice.
SELECT
    ingested_date,
    count(*) AS line_count,
    sum(strlen(line_text))::BIGINT AS text_bytes,
    count(DISTINCT file_id) AS source_files
FROM ${checked_lines}
WHERE reason IS NULL
GROUP BY ALL
