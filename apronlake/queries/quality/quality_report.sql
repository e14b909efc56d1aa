SELECT *, failures = 0 AS passed
FROM (
    SELECT checks.*, 'not_null' AS check_name, count(failed.model) AS failures
    FROM ${not_null_checks} AS checks
    LEFT JOIN ${not_null_failures} AS failed USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stage_arrivals', 'status_bucket', 'accepted_values', count(*)
    FROM ${accepted_values_failures}
)
