-- Latest orders modified inside the window.
WITH ${latest_orders}
SELECT id, orderNumber AS order_number, CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) AS modified_on FROM latest
WHERE CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${window_lo}' AND CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${window_hi}'
