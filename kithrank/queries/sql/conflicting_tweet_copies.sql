WITH distinct_copies AS (
    SELECT * EXCLUDE (received_at, posted_at), count(*) AS deliveries FROM valid_deliveries GROUP BY ALL
)
SELECT tweet_id, sum(deliveries)::BIGINT AS copies, count(*) AS versions,
    concat_ws(',',
        if(count(DISTINCT [created_at]) > 1, 'created_at', NULL),
        if(count(DISTINCT [description]) > 1, 'description', NULL),
        if(count(DISTINCT [hashtags]) > 1, 'hashtags', NULL),
        if(count(DISTINCT [lang]) > 1, 'lang', NULL),
        if(count(DISTINCT [reply_to_user_id]) > 1, 'reply_to_user_id', NULL),
        if(count(DISTINCT [rt_description]) > 1, 'rt_description', NULL),
        if(count(DISTINCT [rt_screen_name]) > 1, 'rt_screen_name', NULL),
        if(count(DISTINCT [rt_user_id]) > 1, 'rt_user_id', NULL),
        if(count(DISTINCT [screen_name]) > 1, 'screen_name', NULL),
        if(count(DISTINCT [text]) > 1, 'text', NULL),
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL)
    ) AS differing
FROM distinct_copies
GROUP BY tweet_id
HAVING count(*) > 1
