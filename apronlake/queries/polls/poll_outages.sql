WITH polls AS (
    SELECT DISTINCT feed_id, polled_at, outcome IN ('sent', 'empty') AS succeeded
    FROM ${poll_outcomes}
),
gaps AS (
    SELECT
        feed_id,
        polled_at AS last_success_at,
        lead(polled_at) OVER (PARTITION BY feed_id ORDER BY polled_at) AS next_success_at
    FROM polls
    WHERE succeeded
)
SELECT
    *,
    (epoch_us(next_success_at) - epoch_us(last_success_at)) / 1e6 - 600 AS uncovered_seconds,
    (
        SELECT count(*)
        FROM polls
        WHERE polls.feed_id = gaps.feed_id
            AND polled_at > last_success_at
            AND polled_at < next_success_at
    ) AS failed_polls
FROM gaps
WHERE next_success_at > last_success_at + INTERVAL 600 SECONDS
