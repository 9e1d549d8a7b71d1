-- The whole balance history.
SELECT * FROM balance_transactions
