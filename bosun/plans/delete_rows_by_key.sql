-- Live rows per published roster; empty rosters do not appear.
WITH ${booking_events}
SELECT year(CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year, CASE WHEN has_forms THEN regexp_replace(type, '[^\p{L}\p{N}_]+|_', ' ', 'g') ELSE 'Reservations' END AS destination, count(*) AS row_count FROM state GROUP BY ALL
