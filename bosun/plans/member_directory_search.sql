-- Directory people of one year's membership lines: every combination of label answers per
-- line (one value or null per label), each giving its primary, secondary and child members.
WITH base AS (
    SELECT id, order_number, created_on, product_name, customizations, from_json(customizations, '[{"label":"VARCHAR","value":"VARCHAR"}]') AS form
    FROM order_lines
    WHERE created_on >= TIMESTAMP '${line_year}-01-01' AND created_on < TIMESTAMP '${next_line_year}-01-01'
      AND product_name ILIKE '%Membership%'
),
combos AS (
    SELECT b.id, b.order_number, b.created_on, b.product_name, b.customizations, renewal_type, home_address, home_phone, cell_phone, primary_name, primary_email, secondary_name, emergency_contact, emergency_phone, child_photo, child_1_name, child_2_name, child_3_name, child_4_name, child_5_name
    FROM base b,
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Confirm Membership Type'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Confirm Membership Type'), lambda x: x.value) END) AS a0(renewal_type),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Primary Address' OR x.label = 'Address'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Primary Address' OR x.label = 'Address'), lambda x: x.value) END) AS a1(home_address),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Home Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Home Phone'), lambda x: x.value) END) AS a2(home_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value) END) AS a3(cell_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Primary Member Name'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Primary Member Name'), lambda x: x.value) END) AS a4(primary_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Primary Email'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Primary Email'), lambda x: x.value) END) AS a5(primary_email),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Secondary Member Name'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Secondary Member Name'), lambda x: x.value) END) AS a6(secondary_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Emergency Contact Name'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Emergency Contact Name'), lambda x: x.value) END) AS a7(emergency_contact),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Emergency Contact Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Emergency Contact Phone'), lambda x: x.value) END) AS a8(emergency_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Club Photography'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Club Photography'), lambda x: x.value) END) AS a9(child_photo),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #1'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #1'), lambda x: x.value) END) AS a10(child_1_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #2'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #2'), lambda x: x.value) END) AS a11(child_2_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #3'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #3'), lambda x: x.value) END) AS a12(child_3_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #4'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #4'), lambda x: x.value) END) AS a13(child_4_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #5'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Child Family Member #5'), lambda x: x.value) END) AS a14(child_5_name)
),
people AS (
    SELECT c.*, p.relationship,
           CASE p.slot WHEN 0 THEN c.primary_name WHEN 1 THEN c.secondary_name WHEN 2 THEN c.child_1_name
                       WHEN 3 THEN c.child_2_name WHEN 4 THEN c.child_3_name WHEN 5 THEN c.child_4_name
                       ELSE c.child_5_name END AS member_name
    FROM combos c
    CROSS JOIN (VALUES (0, 'Primary Member'), (1, 'Secondary Member'), (2, 'Child Member'), (3, 'Child Member'),
                       (4, 'Child Member'), (5, 'Child Member'), (6, 'Child Member')) AS p(slot, relationship)
)
SELECT id, order_number, created_on, product_name, renewal_type, home_address, home_phone, cell_phone, member_name,
       primary_email, emergency_contact, emergency_phone, child_photo, customizations, relationship, primary_name
FROM people
WHERE member_name IS NOT NULL AND member_name <> '' AND lower(member_name) LIKE '%%'
