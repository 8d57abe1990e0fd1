SELECT there.contacted_user_id AS user_a, there.user_id AS user_b,
    there.weight AS weight_a_to_b, back.weight AS weight_b_to_a,
    ln(1 + there.weight + back.weight) AS two_way_score,
    least(there.weight, back.weight) / greatest(there.weight, back.weight) AS balance
FROM links there JOIN links back ON there.user_id = back.contacted_user_id AND there.contacted_user_id = back.user_id
WHERE there.contacted_user_id < there.user_id
