-- Person entries (0-based line and entry positions) of every line of the latest orders.
${latest_orders},
order_lines_x AS (SELECT id, generate_subscripts(lineItems, 1) - 1 AS line_pos, unnest(lineItems) AS li FROM latest),
entries_x AS (
    SELECT id, line_pos, li.customizations AS form, generate_subscripts(li.customizations, 1) - 1 AS entry_pos,
           unnest(li.customizations) AS e
    FROM order_lines_x
),
person AS (SELECT * FROM entries_x WHERE e.label IN ('Primary Member Name', 'Primary Membership Name', 'Secondary Member Name', 'Child Family Member #1', 'Child Family Member #2', 'Child Family Member #3', 'Child Family Member #4'))
