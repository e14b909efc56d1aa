-- Every committed line that is not blank, with its typed fields and what is wrong with it.
WITH documents AS (
    SELECT
        lake_lines.*,
        make_timestamp(epoch_us(committed_at)) AS committed_at,
        try_cast(line_text AS JSON) AS document
    FROM lake_lines
    JOIN lake_commits USING (file_id)
    WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')
),
decoded AS (SELECT *, unnest(${message_fields}) FROM documents)
SELECT
    *,
    CASE
        WHEN (document ->> 'scheduled_arrival_utc') IS NOT NULL AND scheduled_arrival_utc IS NULL
        THEN 'scheduled_arrival_utc'
        WHEN (document ->> 'revised_arrival_utc') IS NOT NULL AND revised_arrival_utc IS NULL
        THEN 'revised_arrival_utc'
        WHEN (document ->> 'ingested_at') IS NOT NULL AND ingested_at IS NULL
        THEN 'ingested_at'
    END AS bad_field,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN bad_field IS NOT NULL THEN 'bad_time'
    END AS reason,
    ingested_at::DATE AS ingested_date
FROM ${typed_fields}
