WITH delays AS (
    SELECT posted_at::DATE AS tweet_day, floor((epoch_us(received_at) - epoch_us(posted_at)) / 1e6)::BIGINT AS delay
    FROM tweets JOIN tweet_times USING (created_at)
)
SELECT tweet_day, count(*) AS deliveries,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day
FROM delays
GROUP BY tweet_day
