-- Header fields of the latest orders.
WITH ${latest_orders}
SELECT orderNumber AS order_no, coalesce(billingAddress.firstName, '') || ' ' || coalesce(billingAddress.lastName, '') AS name, customerEmail AS email, coalesce(billingAddress.address1, '') || CASE WHEN billingAddress.address2 IS NULL THEN '' ELSE ' ' || billingAddress.address2 END || ', ' || coalesce(billingAddress.city, '') || ', ' || coalesce(billingAddress.state, '') || ' ' || coalesce(billingAddress.postalCode, '') AS address, fulfillmentStatus AS status,
       TRY_CAST(grandTotal.value AS DECIMAL(18, 2)) AS grand_total, TRY_CAST(discountTotal.value AS DECIMAL(18, 2)) AS discount,
       year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year
FROM latest
