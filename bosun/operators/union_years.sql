-- Latest orders of the earlier years with their year.
WITH ${latest_orders}
SELECT id, orderNumber AS order_number, year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year FROM latest
WHERE year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) IN (${earlier_years})
