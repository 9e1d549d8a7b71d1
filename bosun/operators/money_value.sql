-- Money values of the latest orders as decimals.
WITH ${latest_orders}
SELECT id AS order_id, TRY_CAST(subtotal.value AS DECIMAL(18, 2)) AS subtotal, TRY_CAST(discountTotal.value AS DECIMAL(18, 2)) AS discount_total,
       TRY_CAST(taxTotal.value AS DECIMAL(18, 2)) AS tax_total, TRY_CAST(grandTotal.value AS DECIMAL(18, 2)) AS grand_total
FROM latest
