-- Earlier membership buyers who bought nothing in the report year.
WITH ${latest_orders}
SELECT DISTINCT customerEmail AS customer_email FROM latest
WHERE year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) IN (${earlier_years}) AND coalesce(list_bool_or(list_transform(lineItems, lambda li: coalesce(ends_with(li.productName, 'Family Membership') OR ends_with(li.productName, 'Partner Membership') OR ends_with(li.productName, 'Individual Membership') OR ends_with(li.productName, 'Emeritus Membership') OR ends_with(li.productName, 'Junior Membership'), FALSE))), FALSE)
EXCEPT
SELECT DISTINCT customerEmail FROM latest WHERE CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${year}-01-01' AND CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${next_year}-01-01'
