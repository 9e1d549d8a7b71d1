-- Buyer email from charge descriptions ('' otherwise).
SELECT id, CASE WHEN starts_with(description, 'Charge for') THEN regexp_replace(substr(description, 11), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE '' END AS email
FROM balance_transactions
