SELECT 'users' AS tbl, * FROM latest_profiles
UNION ALL BY NAME
SELECT 'contacts' AS tbl, * EXCLUDE (interaction_score) FROM interaction_counts
UNION ALL BY NAME
SELECT 'contact_tweets' AS tbl, * FROM contact_texts
UNION ALL BY NAME
SELECT 'user_hashtags' AS tbl, * FROM user_hashtag_counts
