-- Membership form answers of every order with a membership line (last answer wins).
WITH ${parsed_orders}
SELECT order_no, membership_type, renewal_type, membership_home_phone AS home_phone, cell_phone, address_override,
       secondary_name, secondary_email, emergency_contact, emergency_phone
FROM parsed
