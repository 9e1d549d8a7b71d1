-- Ledger rows (class view) of completed orders and cancellations of bookings with forms.
WITH ${parsed_orders}, ${members_by_year}, ${booking_events},
ledger AS (
    SELECT en.*, year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS booking_year,
           CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status
    FROM enriched en
    LEFT JOIN members m ON m.email = en.email AND m.year = year(CAST(regexp_extract(en.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP))
    WHERE en.found AND (en.action = 'order.completed' OR (en.action = 'canceled' AND en.has_forms))
)
,
live_counts AS (
    SELECT year(CAST(regexp_extract(s.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year, CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status, count(*) AS n
    FROM state s LEFT JOIN members m ON m.email = s.email AND m.year = year(CAST(regexp_extract(s.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP))
    GROUP BY ALL
),
ledger_counts AS (SELECT booking_year AS year, member_status, count(*) AS n FROM ledger GROUP BY ALL)
SELECT coalesce(l.year, d.year) AS year, coalesce(l.member_status, d.member_status) AS member_status,
       coalesce(l.n, 0) AS live_bookings, coalesce(d.n, 0) AS ledger_rows
FROM live_counts l FULL OUTER JOIN ledger_counts d ON l.year = d.year AND l.member_status = d.member_status
