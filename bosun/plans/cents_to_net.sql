-- Amount, fee and net of every movement in currency units.
SELECT id, CAST(CAST(amount AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS total, CAST(CAST(fee AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS fee,
       CAST(CAST(amount - fee AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS net
FROM balance_transactions
