-- Wide parsed orders (one row per qualifying order), written as explode + aggregate.
-- Template slots: ${scope} filters the latest order versions, ${qualify} and
-- ${mooring} are predicates on a line `li`, ${membership} likewise.
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY CAST(modifiedOn AS TIMESTAMPTZ) DESC NULLS LAST, fetchedAt DESC NULLS LAST
        ) AS rn
        FROM shop_orders
    ) WHERE rn = 1
),
scoped AS (
    SELECT *, year(CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP)) AS order_year
    FROM latest
    WHERE ${scope}
),
order_lines_x AS (
    SELECT id AS oid, generate_subscripts(lineItems, 1) AS lp, unnest(lineItems) AS li FROM scoped
),
tagged AS (
    SELECT oid, lp, li, coalesce(${membership}, FALSE) AS is_mem, coalesce(${mooring}, FALSE) AS is_moor,
           coalesce(${qualify}, FALSE) AS qualifies
    FROM order_lines_x
),
entries_x AS (
    SELECT oid, lp, is_mem, is_moor, li.customizations AS form,
           generate_subscripts(li.customizations, 1) AS ep, unnest(li.customizations) AS e
    FROM tagged WHERE li.customizations IS NOT NULL
),
by_entry AS (
    SELECT oid,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Confirm Membership Type') AS renewal_type,
        arg_max_null(regexp_replace(e.value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Cell Phone') AS cell_phone,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Primary Address') AS address_override,
        count(*) FILTER (WHERE is_mem AND e.label = 'Primary Address') AS address_answers,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Secondary Member Name') AS secondary_name,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Secondary Member Email') AS secondary_email,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Emergency Contact Name') AS emergency_contact,
        arg_max_null(regexp_replace(e.value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Emergency Contact Phone') AS emergency_phone,
        arg_max_null(CASE WHEN is_mem AND e.label = 'Home Phone' THEN regexp_replace(e.value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE e.value END, lp * 100000 + ep)
            FILTER (WHERE (is_mem AND e.label = 'Home Phone') OR (is_moor AND e.label = 'Phone')) AS home_phone,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #1') AS child_1_name,
        arg_max_null(form[ep + 1].value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #1') AS child_1_dob,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #2') AS child_2_name,
        arg_max_null(form[ep + 1].value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #2') AS child_2_dob,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #3') AS child_3_name,
        arg_max_null(form[ep + 1].value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #3') AS child_3_dob,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #4') AS child_4_name,
        arg_max_null(form[ep + 1].value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #4') AS child_4_dob,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #5') AS child_5_name,
        arg_max_null(form[ep + 1].value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Child Family Member #5') AS child_5_dob,
        count(*) FILTER (WHERE is_mem AND e.label = 'Club Photography') AS photo_answers,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_mem AND e.label = 'Club Photography') AS photo_answer,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_moor AND e.label = 'Phone') AS mooring_phone,
        arg_max_null(regexp_replace(e.value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), lp * 100000 + ep)
            FILTER (WHERE is_mem AND e.label = 'Home Phone') AS membership_home_phone,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_moor AND e.label = 'Type of Boat') AS boat_type,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_moor AND e.label = 'Boat Color') AS boat_color,
        arg_max_null(e.value, lp * 100000 + ep) FILTER (WHERE is_moor AND e.label = 'Town Boat Permit #') AS town_permit_no
    FROM entries_x GROUP BY oid
),
by_line AS (
    SELECT oid,
        bool_or(qualifies) AS qualifies,
        arg_max_null(li.productName, lp) FILTER (WHERE is_mem) AS membership_type,
        arg_max_null(li.productName, lp) FILTER (WHERE is_moor) AS mooring_location,
        arg_max_null(li.variantOptions[1].value, lp) FILTER (WHERE is_moor AND len(li.variantOptions) > 0) AS mooring_color,
        bool_or(li.productName = 'Mooring Services') AS has_service,
        bool_or(is_moor) AS has_mooring
    FROM tagged GROUP BY oid
),
parsed AS (
    SELECT
        o.orderNumber AS order_no,
        coalesce(o.billingAddress.firstName, '') || ' ' || coalesce(o.billingAddress.lastName, '') AS primary_name,
        coalesce(o.customerEmail, '') AS primary_email,
        coalesce(e.secondary_name, '') AS secondary_name,
        coalesce(e.secondary_email, '') AS secondary_email,
        coalesce(l.membership_type, '') AS membership_type,
        coalesce(e.renewal_type, '') AS renewal_type,
        coalesce(o.fulfillmentStatus, '') AS fulfillment,
        TRY_CAST(o.grandTotal.value AS DECIMAL(18, 2)) AS price,
        TRY_CAST(o.discountTotal.value AS DECIMAL(18, 2)) AS discount,
        CASE WHEN coalesce(e.address_answers, 0) > 0 THEN coalesce(e.address_override, '')
             ELSE coalesce(o.billingAddress.address1, '')
                  || CASE WHEN o.billingAddress.address2 IS NULL THEN '' ELSE ' ' || o.billingAddress.address2 END
                  || ', ' || coalesce(o.billingAddress.city, '') || ', ' || coalesce(o.billingAddress.state, '')
                  || ' ' || coalesce(o.billingAddress.postalCode, '') END AS home_address,
        coalesce(e.home_phone, '') AS home_phone,
        coalesce(e.membership_home_phone, '') AS membership_home_phone,
        coalesce(e.mooring_phone, '') AS mooring_phone,
        CASE WHEN coalesce(e.address_answers, 0) > 0 THEN coalesce(e.address_override, '') END AS address_override,
        coalesce(e.cell_phone, '') AS cell_phone,
        coalesce(e.emergency_contact, '') AS emergency_contact,
        coalesce(e.emergency_phone, '') AS emergency_phone,
        coalesce(e.child_1_name, '') AS child_1_name, coalesce(e.child_1_dob, '') AS child_1_dob,
        coalesce(e.child_2_name, '') AS child_2_name, coalesce(e.child_2_dob, '') AS child_2_dob,
        coalesce(e.child_3_name, '') AS child_3_name, coalesce(e.child_3_dob, '') AS child_3_dob,
        coalesce(e.child_4_name, '') AS child_4_name, coalesce(e.child_4_dob, '') AS child_4_dob,
        coalesce(e.child_5_name, '') AS child_5_name, coalesce(e.child_5_dob, '') AS child_5_dob,
        CASE WHEN coalesce(e.photo_answers, 0) = 0 THEN 'Not Applicable'
             WHEN e.photo_answer = 'The club may publish my child''s photo.' THEN 'Yes' ELSE 'No' END AS child_photo_approved,
        coalesce(l.mooring_location, '') AS mooring_location,
        coalesce(l.mooring_color, '') AS mooring_color,
        coalesce(e.boat_type, '') AS boat_type,
        coalesce(e.boat_color, '') AS boat_color,
        coalesce(e.town_permit_no, '') AS town_permit_no,
        CASE WHEN l.has_service THEN 'Yes' ELSE 'No' END AS mooring_services,
        o.order_year AS year,
        o.customerEmail AS customer_email,
        l.has_mooring
    FROM scoped o
    JOIN by_line l ON l.oid = o.id
    LEFT JOIN by_entry e ON e.oid = o.id
    WHERE l.qualifies
)
