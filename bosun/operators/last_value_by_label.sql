-- Per order and label, the value of the last entry across lines, and how many there are.
WITH ${latest_orders},
order_lines_x AS (SELECT id, generate_subscripts(lineItems, 1) AS lp, unnest(lineItems) AS li FROM latest),
entries_x AS (SELECT id, lp, generate_subscripts(li.customizations, 1) AS ep, unnest(li.customizations) AS e FROM order_lines_x)
SELECT id AS order_id, e.label AS label, arg_max_null(e.value, lp * 100000 + ep) AS value, CAST(count(*) AS INTEGER) AS occurrences
FROM entries_x GROUP BY id, e.label
