WITH checked AS (
    SELECT request_id,
        coalesce(reason, if(request_id IN (SELECT request_id FROM lookup_contacts), NULL, 'no_contacts')) AS reason
    FROM validate_requests
)
SELECT request_id, if(reason IS NULL, 'OK', 'INVALID') AS status, reason FROM checked
