-- Billing name and address text of every distinct landing.
SELECT DISTINCT id, modifiedOn AS modified_on, coalesce(billingAddress.firstName, '') || ' ' || coalesce(billingAddress.lastName, '') AS full_name, coalesce(billingAddress.address1, '') || CASE WHEN billingAddress.address2 IS NULL THEN '' ELSE ' ' || billingAddress.address2 END || ', ' || coalesce(billingAddress.city, '') || ', ' || coalesce(billingAddress.state, '') || ' ' || coalesce(billingAddress.postalCode, '') AS address FROM shop_orders
