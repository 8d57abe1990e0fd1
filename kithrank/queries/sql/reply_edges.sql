SELECT * FROM contact_edges WHERE tweet_type = 'reply'
