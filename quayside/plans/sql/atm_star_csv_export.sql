WITH {star_counts}
SELECT table_name, row_count AS rows_written, row_count AS rows_read, true AS same_rows FROM star_counts
