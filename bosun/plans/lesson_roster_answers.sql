-- Answers of live bookings with forms, one row per question with its occurrence.
WITH ${booking_events},
live_forms AS (
    SELECT s.id, s.type, s.datetime, v.forms FROM state s
    JOIN versions v ON v.id = s.id AND v.valid_from = s.valid_from
    WHERE s.has_forms
),
questions AS (
    SELECT id, type, datetime, flatten(list_transform(forms, lambda f: coalesce(f."values", []))) AS qs FROM live_forms
),
numbered AS (SELECT id, type, datetime, generate_subscripts(qs, 1) - 1 AS position, unnest(qs) AS q FROM questions)
SELECT year(CAST(regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS year, regexp_replace(type, '[^\p{L}\p{N}_]+|_', ' ', 'g') AS class_name, id AS order_id,
       q.name AS question,
       CAST(row_number() OVER (PARTITION BY id, q.name ORDER BY position) AS INTEGER) AS occurrence,
       CAST(position AS INTEGER) AS position, q.value AS answer
FROM numbered
