-- Reads latest_profiles_by_time in place of latest_profiles.
-- Reads contact_texts_by_time in place of contact_texts.
SELECT * FROM keyed_serving_lines
