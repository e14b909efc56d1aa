WITH early AS (FROM poll_responses WHERE polled_at < TIMESTAMPTZ '2026-04-15 11:00:00+00')
SELECT 1 AS run_no, * FROM (WITH poll_responses AS (FROM early) FROM ${layer_counts})
UNION ALL
SELECT 2, * FROM ${layer_counts}
