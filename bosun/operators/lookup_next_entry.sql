-- Birth date of child entries: the value of the next entry of the same form.
WITH ${person_entries}
SELECT id AS order_id, CAST(line_pos AS INTEGER) AS line_pos, CAST(entry_pos AS INTEGER) AS entry_pos,
       CASE WHEN e.label IN ('Child Family Member #1', 'Child Family Member #2', 'Child Family Member #3', 'Child Family Member #4')
            THEN form[entry_pos + 2].value END AS date_of_birth
FROM person
