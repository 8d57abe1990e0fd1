SELECT user_id, contacted_user_id, c.reply_count::BIGINT AS reply_count, c.retweet_count::BIGINT AS retweet_count,
    ln(1 + weight) AS interaction_score
FROM stored_contacts c JOIN weighted_contacts USING (user_id, contacted_user_id)
WHERE weight > 0
