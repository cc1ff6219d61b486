SELECT * EXCLUDE (member_id), count(*) AS copies
FROM ${_folded_members}
GROUP BY ALL
HAVING copies > 1
