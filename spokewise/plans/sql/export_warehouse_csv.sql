WITH /*fact*/, /*wcounts*/
SELECT table_name, row_count FROM wcounts
