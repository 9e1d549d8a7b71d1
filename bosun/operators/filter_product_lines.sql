-- Stored lines whose product name contains 'Membership' in any case.
SELECT id, product_name FROM order_lines WHERE product_name ILIKE '%Membership%'
