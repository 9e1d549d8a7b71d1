-- Shop payment documents, exact repeats once.
SELECT DISTINCT * FROM commerce_transactions
