-- Live bookings without forms with member status for the booking's year.
WITH ${parsed_orders}, ${members_by_year}, ${booking_events}
SELECT s.id AS order_id, coalesce(s.firstName, '') || ' ' || coalesce(s.lastName, '') AS name, s.email, s.phone,
       s.date AS date_requested, s.time AS time_in, s.endTime AS time_out, s.type,
       CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status,
       year(CAST(regexp_extract(s.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year
FROM state s
LEFT JOIN members m
  ON m.email = s.email AND m.year = year(CAST(regexp_extract(s.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP))
WHERE NOT s.has_forms
