-- Ledger rows (class view) of completed orders and cancellations of bookings with forms.
WITH ${parsed_orders}, ${members_by_year}, ${booking_events},
ledger AS (
    SELECT en.*, year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS booking_year,
           CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status
    FROM enriched en
    LEFT JOIN members m ON m.email = en.email AND m.year = year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP))
    WHERE en.found AND (en.action = 'order.completed' OR (en.action = 'canceled' AND en.has_forms))
)
SELECT booking_year AS year, regexp_replace(type, '[^\p{L}\p{N}_]+|_', ' ', 'g') AS class_name, count(*) AS row_count
FROM ledger GROUP BY ALL
