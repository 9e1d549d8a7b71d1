-- Row letter of every mooring line, per Row option (a null option when there is none).
WITH base AS (SELECT id, product_name, from_json(variant_options, '[{"optionName":"VARCHAR","value":"VARCHAR"}]') AS variants FROM order_lines WHERE product_name ILIKE '%Moorings%')
SELECT b.id, CASE WHEN b.product_name ILIKE '%shoreline%' OR r.row_option IS NULL THEN 'Shoreline' ELSE r.row_option END AS row
FROM base b, unnest(CASE WHEN coalesce(len(list_transform(list_filter(b.variants, lambda x: x.optionName = 'Row'), lambda x: x.value)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_transform(list_filter(b.variants, lambda x: x.optionName = 'Row'), lambda x: x.value) END) AS r(row_option)
