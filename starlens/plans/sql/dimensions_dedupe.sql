SELECT dimension, member_id, gender, family_income, peer_influence, learning_disabilities,
    distance_from_home, motivation_level
FROM ${_stored_members}
SEMI JOIN (SELECT * EXCLUDE (member_id), min(member_id) AS member_id FROM ${_folded_members} GROUP BY ALL)
    USING (dimension, member_id)
WHERE dimension IN ('dim_student', 'dim_motivation')
