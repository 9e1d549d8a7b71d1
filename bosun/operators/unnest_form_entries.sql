-- Person entries of the latest orders with their positions.
WITH ${person_entries}
SELECT id AS order_id, CAST(line_pos AS INTEGER) AS line_pos, CAST(entry_pos AS INTEGER) AS entry_pos, e.label AS label, e.value AS value
FROM person
