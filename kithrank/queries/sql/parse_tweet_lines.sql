WITH read AS (
    SELECT line_id, line,
        list_transform(
            json_extract_string(line, [
                '$.id', '$.id_str', '$.user.id', '$.user.id_str',
                '$.retweeted_status.user.id', '$.retweeted_status.user.id_str',
                '$.in_reply_to_user_id', '$.in_reply_to_user_id_str'
            ]),
            lambda id: TRY_CAST(trunc(TRY_CAST(id AS DECIMAL(38, 18))) AS BIGINT)
        ) AS ids
    FROM json_objects
)
SELECT line_id,
    coalesce(ids[1], ids[2]) AS tweet_id,
    line ->> '$.created_at' AS created_at,
    line ->> '$.lang' AS lang,
    line ->> '$.text' AS text,
    CASE WHEN json_type(line, '$.entities.hashtags') = 'ARRAY'
        THEN list_transform(json_extract(line, '$.entities.hashtags[*]'), lambda item: item ->> '$.text')
    END AS hashtags,
    coalesce(ids[3], ids[4]) AS user_id,
    line ->> '$.user.screen_name' AS screen_name,
    line ->> '$.user.description' AS description,
    CASE WHEN (line ->> '$.in_reply_to_user_id') IS NULL THEN ids[8] ELSE ids[7] END AS reply_to_user_id,
    coalesce(ids[5], ids[6]) AS rt_user_id,
    line ->> '$.retweeted_status.user.screen_name' AS rt_screen_name,
    line ->> '$.retweeted_status.user.description' AS rt_description
FROM read
