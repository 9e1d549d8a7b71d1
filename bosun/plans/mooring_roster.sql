-- Mooring lines of one year, one row per combination of answers, with the row letter and
-- whether any line of the same order number is a mooring service.
WITH base AS (
    SELECT id, order_number, product_name, from_json(customizations, '[{"label":"VARCHAR","value":"VARCHAR"}]') AS form, from_json(variant_options, '[{"optionName":"VARCHAR","value":"VARCHAR"}]') AS variants
    FROM order_lines
    WHERE created_on >= TIMESTAMP '${line_year}-01-01' AND created_on < TIMESTAMP '${next_line_year}-01-01'
      AND product_name ILIKE '%Moorings%'
),
serviced AS (SELECT DISTINCT order_number FROM order_lines WHERE product_name ILIKE '%mooring services%'),
combos AS (
    SELECT b.order_number, b.product_name, primary_name, primary_email, type_of_boat, color, location_answer, letter, row_option, town_boat_permit, identify_boat, address, phone
    FROM base b,
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Name'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Name'), lambda x: x.value) END) AS a0(primary_name),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Email'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Email'), lambda x: x.value) END) AS a1(primary_email),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Type of Boat'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Type of Boat'), lambda x: x.value) END) AS a2(type_of_boat),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Boat Color'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Boat Color'), lambda x: x.value) END) AS a3(color),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Location'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Location'), lambda x: x.value) END) AS a4(location_answer),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.variants, lambda x: x.optionName = 'Letter'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.variants, lambda x: x.optionName = 'Letter'), lambda x: x.value) END) AS a5(letter),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.variants, lambda x: x.optionName = 'Row'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.variants, lambda x: x.optionName = 'Row'), lambda x: x.value) END) AS a6(row_option),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Town Boat Permit #'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Town Boat Permit #'), lambda x: x.value) END) AS a7(town_boat_permit),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Identifying features of the boat'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Identifying features of the boat'), lambda x: x.value) END) AS a8(identify_boat),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Address'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Address'), lambda x: x.value) END) AS a9(address),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Phone'), lambda x: x.value) END) AS a10(phone)
)
SELECT c.product_name AS location, c.primary_name, c.primary_email, c.type_of_boat, c.color, c.letter,
       CASE WHEN c.product_name ILIKE '%shoreline%' OR c.row_option IS NULL THEN 'Shoreline' ELSE c.row_option END AS row,
       c.town_boat_permit, c.identify_boat, c.address, c.phone,
       CASE WHEN s.order_number IS NULL THEN 'No' ELSE 'Yes' END AS mooring_services
FROM combos c LEFT JOIN serviced s ON s.order_number = c.order_number
WHERE c.primary_name IS NOT NULL AND c.primary_name <> ''
