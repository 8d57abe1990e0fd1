SELECT contacted_user_id, count(*) AS listed, count(*) FILTER (rank <= 10) AS in_top_ten,
    count(*) FILTER (rank = 1) AS ranked_first, count(DISTINCT user_id) AS users_reached,
    avg(rank) AS mean_rank, max(score) AS best_score
FROM ranked_candidates
GROUP BY contacted_user_id
