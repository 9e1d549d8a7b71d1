-- Stored lines with their JSON forms and variants read back as lists ([] for none).
SELECT id, order_number, created_on, product_name,
       coalesce(from_json(customizations, '[{"label":"VARCHAR","value":"VARCHAR"}]'), CAST([] AS STRUCT(label VARCHAR, value VARCHAR)[])) AS form,
       coalesce(from_json(variant_options, '[{"optionName":"VARCHAR","value":"VARCHAR"}]'), CAST([] AS STRUCT(optionName VARCHAR, value VARCHAR)[])) AS variants
FROM order_lines
