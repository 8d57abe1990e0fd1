-- Reads recommend_contacts in place of earlier_answers.
-- Reads recommend_after_merge in place of later_answers.
SELECT * FROM changed_answers
