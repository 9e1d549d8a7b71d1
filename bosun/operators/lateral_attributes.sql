-- Home phone, cell phone and address answers of every stored line, one row per combination.
WITH base AS (SELECT id, from_json(customizations, '[{"label":"VARCHAR","value":"VARCHAR"}]') AS form FROM order_lines)
SELECT b.id, home_phone, cell_phone, address
FROM base b,
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Home Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Home Phone'), lambda x: x.value) END) AS a0(home_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Cell Phone'), lambda x: x.value) END) AS a1(cell_phone),
     unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.form, lambda x: x.label = 'Primary Address' OR x.label = 'Address'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.form, lambda x: x.label = 'Primary Address' OR x.label = 'Address'), lambda x: x.value) END) AS a2(address)
