-- Sum of the first payment's fees per document (null without payment, 0 without fees).
WITH docs AS (SELECT DISTINCT * FROM commerce_transactions)
SELECT salesOrderId AS order_id,
       CASE WHEN len(payments) = 0 THEN NULL
            WHEN EXISTS (SELECT 1 FROM (SELECT unnest(payments[1].processingFees) AS f) WHERE TRY_CAST(f.amount.value AS DECIMAL(18, 2)) IS NULL) THEN NULL
            ELSE CAST(coalesce((SELECT sum(TRY_CAST(f.amount.value AS DECIMAL(18, 2))) FROM (SELECT unnest(payments[1].processingFees) AS f)), 0) AS DECIMAL(18, 2))
       END AS processing_fees
FROM docs
