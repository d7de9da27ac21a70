WITH {star_counts}
SELECT table_name, CAST(column_count AS INTEGER) AS column_count, row_count FROM star_counts
