-- Phone answers of the stored forms with surrounding white space removed, with 0-based positions.
WITH entries AS (
    SELECT id, generate_subscripts(form, 1) - 1 AS entry_pos, unnest(form) AS e
    FROM (SELECT id, from_json(customizations, '[{"label":"VARCHAR","value":"VARCHAR"}]') AS form FROM order_lines)
)
SELECT id, CAST(entry_pos AS INTEGER) AS entry_pos, e.label AS label, regexp_replace(e.value, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS phone
FROM entries WHERE e.label IN ('Home Phone', 'Cell Phone', 'Emergency Contact Phone')
