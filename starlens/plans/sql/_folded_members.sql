SELECT * REPLACE (
    lower(gender) AS gender, lower(peer_influence) AS peer_influence,
    lower(learning_disabilities) AS learning_disabilities, lower(teacher_quality) AS teacher_quality,
    lower(school_type) AS school_type, lower(access_to_resources) AS access_to_resources,
    lower(parental_involvement) AS parental_involvement, lower(motivation_level) AS motivation_level
)
FROM ${_stored_members}
