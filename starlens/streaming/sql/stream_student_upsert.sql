SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id AS last_change_id
FROM ${_latest_changes}
WHERE change_type <> 'delete'
