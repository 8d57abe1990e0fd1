SELECT DISTINCT request_id, tweet_id, tweet_type, target_id
FROM well_formed_requests r JOIN delivered_edges e USING (user_id)
WHERE e.received_at >= r.received_at AND e.received_at < r.received_at + INTERVAL 24 HOURS
