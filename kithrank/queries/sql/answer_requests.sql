SELECT request_id, count(rank) AS results,
    if(status = 'INVALID', 'INVALID', coalesce(string_agg(
        contacted_user_id || chr(9) || screen_name || chr(9) || description || chr(9) || tweet_text, chr(10)
        ORDER BY rank
    ), '')) AS body
FROM request_status LEFT JOIN recommend_contacts USING (request_id)
GROUP BY request_id, status
