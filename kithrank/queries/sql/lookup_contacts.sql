SELECT request_id, contacted_user_id, reply_count::BIGINT AS reply_count, retweet_count::BIGINT AS retweet_count
FROM well_formed_requests JOIN stored_contacts USING (user_id)
