-- Distinct buyer emails of the report year (case-sensitive, null once).
WITH ${latest_orders}
SELECT DISTINCT customerEmail AS customer_email FROM latest WHERE CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${year}-01-01' AND CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${next_year}-01-01'
