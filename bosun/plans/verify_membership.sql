-- Member status of every booking version for its own year.
WITH ${parsed_orders}, ${members_by_year},
v AS (SELECT DISTINCT id, valid_from, email, year(CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year FROM appointments)
SELECT v.id, v.valid_from, v.year, CASE WHEN m.email IS NOT NULL THEN 'Member' ELSE 'Non-Member' END AS member_status
FROM v LEFT JOIN members m ON m.email = v.email AND m.year = v.year
