-- People of every year's membership report: primary, secondary and five children.
WITH ${parsed_orders},
people AS (
    SELECT order_no, 'Primary Member' AS role, 0 AS slot, primary_name AS member_name FROM parsed
    UNION ALL SELECT order_no, 'Secondary Member', 0, secondary_name FROM parsed
    UNION ALL SELECT order_no, 'Child Member', 1, child_1_name FROM parsed
    UNION ALL SELECT order_no, 'Child Member', 2, child_2_name FROM parsed
    UNION ALL SELECT order_no, 'Child Member', 3, child_3_name FROM parsed
    UNION ALL SELECT order_no, 'Child Member', 4, child_4_name FROM parsed
    UNION ALL SELECT order_no, 'Child Member', 5, child_5_name FROM parsed
)
SELECT order_no, role, CAST(slot AS INTEGER) AS slot, member_name FROM people WHERE member_name IS NOT NULL AND member_name <> ''
