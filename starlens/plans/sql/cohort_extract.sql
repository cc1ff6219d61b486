SELECT * FROM ${complete_students} WHERE gender IN ('Male', 'Female')
