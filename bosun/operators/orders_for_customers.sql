-- Every latest order whose email bought in the year before the report year (null-safe).
WITH ${latest_orders},
emails AS (SELECT DISTINCT customerEmail AS e FROM latest WHERE year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) = ${prev_year})
SELECT id, orderNumber AS order_number, customerEmail AS customer_email FROM latest l
WHERE EXISTS (SELECT 1 FROM emails WHERE e IS NOT DISTINCT FROM l.customerEmail)
