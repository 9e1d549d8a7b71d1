-- Ledger rows of completed orders and of cancellations of bookings with forms, all classes.
WITH ${parsed_orders}, ${members_by_year}, ${booking_events}
SELECT en.event_id, en.appointment_id AS order_id,
       coalesce(en.firstName, '') || ' ' || coalesce(en.lastName, '') AS name, en.email, en.phone, en.type,
       en.date AS order_placed,
       '$' || CAST(TRY_CAST(en.price AS DOUBLE) AS VARCHAR) AS list_price,
       '$' || CAST(TRY_CAST(en.amountPaid AS DOUBLE) AS VARCHAR) AS amount_paid,
       en.paid,
       CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status,
       year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year,
       en.action
FROM enriched en
LEFT JOIN members m
  ON m.email = en.email AND m.year = year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP))
WHERE en.found AND (en.action = 'order.completed' OR (en.action = 'canceled' AND en.has_forms))
