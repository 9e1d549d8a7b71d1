-- Card payments of the shop matched to processor charges by charge id, with unmatched ids on either side.
WITH shop AS (
    SELECT DISTINCT * FROM commerce_transactions
),
pays AS (
    SELECT salesOrderId, voided, total, unnest(payments) AS p FROM shop
),
shop_side AS (
    SELECT p.externalTransactionId AS charge_id,
           arg_min(salesOrderId, salesOrderId) AS order_id,
           arg_min(TRY_CAST(total.value AS DECIMAL(18, 2)), salesOrderId) AS shop_total,
           arg_min(coalesce((SELECT sum(TRY_CAST(f.amount.value AS DECIMAL(18, 2))) FROM (SELECT unnest(p.processingFees) AS f)), 0), salesOrderId) AS shop_fees,
           arg_min(voided, salesOrderId) AS voided
    FROM pays
    WHERE p.provider = 'CARDPAY' AND p.externalTransactionId IS NOT NULL
    GROUP BY 1
),
proc_side AS (
    SELECT source AS charge_id, sum(CAST(CAST(amount AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2))) AS processor_total, sum(CAST(CAST(fee AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2))) AS processor_fee
    FROM balance_transactions WHERE type = 'charge' GROUP BY source, CASE WHEN source IS NULL THEN id END
)
SELECT coalesce(s.charge_id, p.charge_id) AS charge_id, s.order_id, s.shop_total, CAST(s.shop_fees AS DECIMAL(18, 2)) AS shop_fees,
       CAST(p.processor_total AS DECIMAL(18, 2)) AS processor_total, CAST(p.processor_fee AS DECIMAL(18, 2)) AS processor_fee, s.voided,
       CASE WHEN s.charge_id IS NOT NULL AND p.charge_id IS NOT NULL THEN 'matched'
            WHEN s.charge_id IS NOT NULL THEN 'shop_only' ELSE 'processor_only' END AS status
FROM shop_side s FULL OUTER JOIN proc_side p ON s.charge_id = p.charge_id
