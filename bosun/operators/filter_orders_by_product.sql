-- Latest orders with a membership line, with how many lines match.
WITH ${latest_orders}
SELECT id, orderNumber AS order_number,
       CAST(len(list_filter(lineItems, lambda li: coalesce(ends_with(li.productName, 'Family Membership') OR ends_with(li.productName, 'Partner Membership') OR ends_with(li.productName, 'Individual Membership') OR ends_with(li.productName, 'Emeritus Membership') OR ends_with(li.productName, 'Junior Membership'), FALSE))) AS INTEGER) AS matching_lines
FROM latest WHERE coalesce(list_bool_or(list_transform(lineItems, lambda li: coalesce(ends_with(li.productName, 'Family Membership') OR ends_with(li.productName, 'Partner Membership') OR ends_with(li.productName, 'Individual Membership') OR ends_with(li.productName, 'Emeritus Membership') OR ends_with(li.productName, 'Junior Membership'), FALSE))), FALSE)
