-- Every two linked accounts, once from each side.
SELECT user_id, contacted_user_id AS neighbor FROM links
UNION
SELECT contacted_user_id, user_id FROM links
