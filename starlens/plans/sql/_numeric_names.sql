SELECT * FROM ${_attribute_names} WHERE position IN (1, 2, 6, 7, 10, 15, 20)
