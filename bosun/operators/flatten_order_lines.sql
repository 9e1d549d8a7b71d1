-- One line-table row per line of the latest orders, forms and variants as JSON text in the stored layout.
WITH ${latest_orders},
x AS (SELECT *, unnest(lineItems) AS li FROM latest)
SELECT li.id AS id, orderNumber AS order_number,
       CAST(regexp_extract(createdOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) AS created_on,
       CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) AS modified_on,
       customerEmail AS customer_email, billingAddress.address2 AS billing_address2, li.id AS line_item_id,
       CASE WHEN li.variantOptions IS NULL THEN NULL ELSE
           '[' || array_to_string(list_transform(li.variantOptions, lambda o:
               '{"optionName": ' || coalesce(CAST(to_json(o.optionName) AS VARCHAR), 'null') || ', "value": ' || coalesce(CAST(to_json(o.value) AS VARCHAR), 'null') || '}'), ', ') || ']'
       END AS variant_options,
       li.sku AS sku, li.productName AS product_name, li.quantity AS quantity,
       TRY_CAST(li.unitPricePaid.value AS DECIMAL(10, 2)) AS unit_price_paid,
       CASE WHEN li.customizations IS NULL THEN 'null' ELSE
           '[' || array_to_string(list_transform(li.customizations, lambda e:
               '{"label": ' || coalesce(CAST(to_json(e.label) AS VARCHAR), 'null') || ', "value": ' || coalesce(CAST(to_json(e.value) AS VARCHAR), 'null') || '}'), ', ') || ']'
       END AS customizations,
       TRY_CAST(grandTotal.value AS DECIMAL(10, 2)) AS grand_total,
       CAST(regexp_extract(fulfilledOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) AS fulfilled_on
FROM x
