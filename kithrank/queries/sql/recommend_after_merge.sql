-- Reads upsert_users in place of stored_users.
-- Reads merge_contacts in place of stored_contacts.
-- Reads merge_contact_tweets in place of stored_contact_tweets.
SELECT * FROM recommend_contacts
