-- Every booking version as a report row.
SELECT DISTINCT id, valid_from, coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS name, email, phone, date,
       time AS time_in, endTime AS time_out, type, year(CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year, coalesce(len(forms) > 0, FALSE) AS has_forms
FROM appointments
