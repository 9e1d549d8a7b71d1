-- Ledger money text of every booking version.
SELECT DISTINCT id, valid_from, '$' || CAST(TRY_CAST(price AS DOUBLE) AS VARCHAR) AS list_price,
       '$' || CAST(TRY_CAST(amountPaid AS DOUBLE) AS VARCHAR) AS amount_paid
FROM appointments
