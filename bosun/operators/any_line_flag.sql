-- Per latest order: whether a line is exactly the mooring service product.
WITH ${latest_orders}
SELECT id AS order_id,
       CASE WHEN coalesce(list_bool_or(list_transform(lineItems, lambda li: li.productName = 'Mooring Services')), FALSE) THEN 'Yes' ELSE 'No' END AS mooring_services
FROM latest
