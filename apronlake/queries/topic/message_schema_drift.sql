WITH objects AS (
    SELECT appended_at, document, json_keys(to_json(${message_fields})) AS declared_names
    FROM ${message_documents}
    WHERE accepted
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(document) || declared_names)) AS field_name
    FROM objects
),
members AS (
    SELECT *, json_extract(document, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS v
    FROM fields
)
SELECT
    field_name,
    CASE
        WHEN v IS NULL THEN 'missing'
        WHEN v::VARCHAR = 'NaN' THEN 'nan'
        WHEN json_type(v) = 'VARCHAR' THEN 'string'
        WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(json_type(v))
    END AS json_type,
    list_contains(declared_names, field_name) AS declared,
    count(*) AS messages,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen
FROM members
GROUP BY ALL
