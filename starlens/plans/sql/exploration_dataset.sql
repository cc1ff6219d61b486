SELECT * FROM ${_featured} WHERE COLUMNS(* EXCLUDE (school)) IS NOT NULL
