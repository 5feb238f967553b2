SELECT * EXCLUDE (batch_no) FROM staged_rows WHERE batch_no IS NULL
