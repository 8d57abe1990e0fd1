WITH uses AS (
    SELECT tweet_id, time_bucket(INTERVAL 30 MINUTES, posted_at) AS half_hour,
        translate(unnest(hashtags), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS hashtag
    FROM valid_deliveries
    WHERE abs(epoch_us(received_at) - epoch_us(posted_at)) <= 3600000000
), windowed AS (
    SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start
    FROM uses ANTI JOIN stop_entries USING (hashtag)
    WHERE hashtag <> ''
)
SELECT window_start, hashtag, count(DISTINCT tweet_id) AS tweet_count FROM windowed GROUP BY ALL
