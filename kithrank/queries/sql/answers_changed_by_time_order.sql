-- Reads recommend in place of earlier_answers.
-- Reads recommend_by_time in place of later_answers.
SELECT * FROM changed_answers
