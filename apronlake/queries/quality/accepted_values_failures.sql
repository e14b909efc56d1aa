SELECT status_bucket, count(*) AS snapshots
FROM ${stage_arrivals}
WHERE status_bucket NOT IN ('on_time', 'delayed', 'unknown')
GROUP BY ALL
