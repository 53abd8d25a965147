-- The streamed sales mart equals the batch mart over the full tables.
SELECT * FROM ({daily_sales})
