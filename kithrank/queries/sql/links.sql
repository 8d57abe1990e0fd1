-- The contacts that count as edges of the graph.
SELECT user_id, contacted_user_id, weight FROM weighted_contacts WHERE user_id <> contacted_user_id AND weight > 0
