SELECT request_id,
    count(*) FILTER (tweet_type = 'reply') AS replies,
    count(*) FILTER (tweet_type = 'retweet') AS retweets,
    count(DISTINCT contacted_user_id) AS senders,
    first(contacted_user_id ORDER BY posted_at DESC, tweet_id DESC) AS last_sender_id,
    max(posted_at) AS last_contact_at
FROM well_formed_requests r LEFT JOIN timed_edges e ON e.user_id = r.user_id AND posted_at <= received_at
GROUP BY request_id
