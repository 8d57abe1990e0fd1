SELECT * FROM answer_requests
