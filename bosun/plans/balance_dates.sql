-- Epoch times as instants and as UTC report dates.
SELECT id, make_timestamp(created * 1000000) AS created_at, make_timestamp(available_on * 1000000) AS available_at,
       strftime(make_timestamp(created * 1000000), '%B %d %Y') AS paid_on,
       strftime(make_timestamp(available_on * 1000000), '%B %d %Y') AS available_text
FROM balance_transactions
