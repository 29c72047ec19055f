-- The clean trades themselves.
SELECT * FROM trades
