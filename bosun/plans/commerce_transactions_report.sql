-- Shop payment documents modified in the report year (wall clock), first payment details and fee sum.
WITH docs AS (
    SELECT DISTINCT * FROM commerce_transactions
    WHERE CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${year}-01-01'
      AND CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${next_year}-01-01'
),
fees AS (
    SELECT salesOrderId, modifiedOn,
           CASE WHEN len(payments) = 0 THEN NULL
                ELSE coalesce((SELECT sum(TRY_CAST(f.amount.value AS DECIMAL(18, 2))) FROM (SELECT unnest(payments[1].processingFees) AS f)), 0)
           END AS fee_sum,
           CASE WHEN len(payments) > 0 AND EXISTS (
                    SELECT 1 FROM (SELECT unnest(payments[1].processingFees) AS f) WHERE TRY_CAST(f.amount.value AS DECIMAL(18, 2)) IS NULL)
                THEN TRUE ELSE FALSE END AS bad_fee
    FROM docs
)
SELECT d.salesOrderId AS order_id,
       d.customerEmail AS customer_email,
       coalesce(strftime(CAST(regexp_extract(d.payments[1].paidOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP), '%B %d %Y'), '') AS paid_on,
       TRY_CAST(d.total.value AS DECIMAL(18, 2)) AS total,
       TRY_CAST(d.totalTaxes.value AS DECIMAL(18, 2)) AS tax,
       CASE WHEN f.bad_fee THEN NULL ELSE CAST(f.fee_sum AS DECIMAL(18, 2)) END AS processing_fees,
       TRY_CAST(d.totalNetPayment.value AS DECIMAL(18, 2)) AS net_payment,
       TRY_CAST(d.discounts[1].amount.value AS DECIMAL(18, 2)) AS discounts,
       coalesce(d.payments[1].creditCardType, '') AS credit_card_type,
       coalesce(d.payments[1].provider, '') AS provider,
       coalesce(d.payments[1].externalTransactionId, '') AS charge_id,
       CASE WHEN d.voided THEN 'Yes' ELSE 'No' END AS voided,
       coalesce(d.paymentGatewayError, '') AS payment_error
FROM docs d JOIN fees f ON f.salesOrderId = d.salesOrderId AND f.modifiedOn = d.modifiedOn
