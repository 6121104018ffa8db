-- Every trial once.
SELECT DISTINCT * FROM typed_rows
