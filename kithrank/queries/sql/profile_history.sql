WITH sightings AS (
    SELECT user_id, posted_at, coalesce(screen_name, '') AS screen_name, coalesce(description, '') AS description,
        row_number() OVER (PARTITION BY user_id ORDER BY posted_at, tweet_id, is_author) AS place
    FROM profile_observations JOIN tweet_times USING (created_at)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, screen_name, description ORDER BY place) AS island
    FROM sightings
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version, screen_name, description,
    min(posted_at) AS valid_from, lead(min(posted_at)) OVER history AS valid_to, count(*) AS observations
FROM islands
GROUP BY user_id, screen_name, description, island
WINDOW history AS (PARTITION BY user_id ORDER BY min(place))
