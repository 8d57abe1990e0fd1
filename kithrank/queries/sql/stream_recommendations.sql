SELECT request_id, status, count(rank) AS results,
    max(contacted_user_id) FILTER (rank = 1) AS top_user_id,
    max(screen_name) FILTER (rank = 1) AS top_screen_name,
    max(score) FILTER (rank = 1) AS top_score
FROM request_status LEFT JOIN recommend_contacts USING (request_id)
GROUP BY request_id, status
