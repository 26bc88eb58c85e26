SELECT * EXCLUDE (deadline) FROM reported_rows
