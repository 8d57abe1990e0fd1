-- The stored contacts with null counts as 0, and their weight.
SELECT *, 2 * reply_count + retweet_count AS weight
FROM (SELECT user_id, contacted_user_id, coalesce(COLUMNS('_count$'), 0)::BIGINT FROM stored_contacts)
