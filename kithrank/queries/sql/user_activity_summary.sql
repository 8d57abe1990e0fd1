WITH per_language AS (
    SELECT user_id, lang, count(*) AS n FROM clean_tweets GROUP BY ALL
), written AS (
    SELECT user_id, sum(n) AS tweet_count, first(lang ORDER BY n DESC, lang) AS main_lang FROM per_language GROUP BY ALL
), sent AS (
    SELECT contacted_user_id AS user_id, sum(reply_count) AS replies_sent, sum(retweet_count) AS retweets_sent,
        count(*) FILTER (i.user_id <> contacted_user_id) AS recipients
    FROM interaction_counts i GROUP BY contacted_user_id
), received AS (
    SELECT user_id, sum(reply_count) AS replies_received, sum(retweet_count) AS retweets_received,
        count(*) FILTER (user_id <> contacted_user_id) AS senders
    FROM interaction_counts GROUP BY user_id
)
SELECT user_id, coalesce(COLUMNS('_(count|sent|received)$'), 0)::BIGINT,
    coalesce(recipients, 0) AS recipients, coalesce(senders, 0) AS senders, main_lang
FROM written FULL JOIN sent USING (user_id) FULL JOIN received USING (user_id)
