-- Latest version of every order, without the landing time.
WITH ${latest_orders}
SELECT * EXCLUDE (fetchedAt) FROM latest
