SELECT * FROM review_rows
