WITH checked AS (
    SELECT *, (SELECT count(*) FROM lookup_contacts c WHERE c.request_id = r.request_id) AS n
    FROM requests r JOIN request_status USING (request_id)
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (status = 'OK') AS answered,
    count(*) FILTER (reason = 'no_contacts') AS no_contacts,
    count(*) FILTER (reason <> 'no_contacts') AS malformed,
    count(DISTINCT TRY_CAST(user_id AS BIGINT)) FILTER (status = 'OK') AS users_served,
    sum(n)::BIGINT AS candidates, max(n) AS max_candidates
FROM checked
GROUP BY ALL
