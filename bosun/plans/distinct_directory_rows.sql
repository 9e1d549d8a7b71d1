-- Distinct nested-directory rows with how many raw rows each stands for.
WITH ${latest_orders},
created AS (
    SELECT * FROM latest
    WHERE CAST(regexp_extract(createdOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${line_year}-01-01'
      AND CAST(regexp_extract(createdOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${next_line_year}-01-01'
),
entries AS (
    SELECT createdOn, customerEmail, li.productName AS product_name, li.customizations AS form,
           generate_subscripts(li.customizations, 1) AS ep, unnest(li.customizations) AS e
    FROM (SELECT createdOn, customerEmail, unnest(lineItems) AS li FROM created)
    WHERE li.productName LIKE '%Member%'
),
people AS (
    SELECT * FROM entries
    WHERE e.label IN ('Primary Member Name', 'Primary Membership Name', 'Secondary Member Name',
                      'Child Family Member #1', 'Child Family Member #2', 'Child Family Member #3', 'Child Family Member #4')
      AND e.value IS NOT NULL AND e.value <> '' AND lower(e.value) LIKE '%%'
),
raw_rows AS (
    SELECT CAST(regexp_extract(p.createdOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) AS created_on, p.customerEmail AS primary_email, p.product_name,
           p.e.label AS relation, p.e.value AS member_name,
           address, photography, home_phone, cell_phone, emergency_contact_name, emergency_contact_phone, confirm_membership_type,
           CASE WHEN p.e.label LIKE 'Child Family Member #%' THEN p.form[p.ep + 1].value END AS date_of_birth,
           CASE WHEN p.e.label NOT IN ('Primary Member Name', 'Primary Membership Name')
                THEN list_filter(p.form, lambda x: x.label IN ('Primary Member Name', 'Primary Membership Name'))[1].value END AS primary_member_name
    FROM people p,
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Address' OR x.label = 'Primary Address'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Address' OR x.label = 'Primary Address'), lambda x: x.value) END) AS a0(address),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Club Photography'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Club Photography'), lambda x: x.value) END) AS a1(photography),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Home Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Home Phone'), lambda x: x.value) END) AS a2(home_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value) END) AS a3(cell_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Emergency Contact Name'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Emergency Contact Name'), lambda x: x.value) END) AS a4(emergency_contact_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Emergency Contact Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Emergency Contact Phone'), lambda x: x.value) END) AS a5(emergency_contact_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(p.form, lambda x: x.label = 'Confirm Membership Type'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(p.form, lambda x: x.label = 'Confirm Membership Type'), lambda x: x.value) END) AS a6(confirm_membership_type)
)
SELECT primary_email, relation, member_name, address, date_of_birth, count(*) AS count
FROM raw_rows
GROUP BY created_on, primary_email, product_name, relation, member_name, address, photography, home_phone, cell_phone,
         emergency_contact_name, emergency_contact_phone, date_of_birth, confirm_membership_type, primary_member_name
