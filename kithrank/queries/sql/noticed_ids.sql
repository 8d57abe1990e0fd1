-- The tweet and the account that each line names as deleted or closed, if any.
WITH lines AS (
    SELECT line, true AS in_notices FROM notice_lines UNION ALL SELECT line, false FROM tweet_lines
), read AS (
    SELECT in_notices,
        list_transform(
            json_extract_string(
                CASE WHEN json_valid(line) THEN line END,
                ['$.delete.status.id', '$.delete.status.id_str', '$.user_delete.id', '$.user_delete.id_str']
            ),
            lambda id: TRY_CAST(trunc(TRY_CAST(id AS DECIMAL(38, 18))) AS BIGINT)
        ) AS ids
    FROM lines
)
SELECT coalesce(ids[1], ids[2]) AS tweet_id, CASE WHEN in_notices THEN coalesce(ids[3], ids[4]) END AS user_id
FROM read
