-- Balance movements created in the report year (UTC), in currency units, with the buyer email.
SELECT id AS source_id,
       CASE WHEN starts_with(description, 'Charge for') THEN regexp_replace(substr(description, 11), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE '' END AS customer_email,
       coalesce(description, '') AS description,
       strftime(make_timestamp(created * 1000000), '%B %d %Y') AS paid_on,
       CAST(CAST(amount AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS total,
       CAST(CAST(fee AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS processing_fees,
       CAST(CAST(amount - fee AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS net_payment,
       reporting_category AS category,
       type,
       source AS txn_id
FROM balance_transactions
WHERE year(make_timestamp(created * 1000000)) = ${year}
