-- Household primary name for non-primary person entries: first primary entry of the same form.
WITH ${person_entries}
SELECT id AS order_id, CAST(line_pos AS INTEGER) AS line_pos, CAST(entry_pos AS INTEGER) AS entry_pos,
       CASE WHEN e.label NOT IN ('Primary Member Name', 'Primary Membership Name')
            THEN list_filter(form, lambda x: x.label IN ('Primary Member Name', 'Primary Membership Name'))[1].value END AS primary_member_name
FROM person
