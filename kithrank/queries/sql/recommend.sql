-- Reads latest_profiles in place of stored_users.
-- Reads interaction_counts in place of stored_contacts.
-- Reads contact_texts in place of stored_contact_tweets.
SELECT * FROM recommend_contacts
