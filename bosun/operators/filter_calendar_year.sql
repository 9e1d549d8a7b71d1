-- Stored lines created in the line year.
SELECT id, order_number, created_on FROM order_lines
WHERE created_on >= TIMESTAMP '${line_year}-01-01' AND created_on < TIMESTAMP '${next_line_year}-01-01'
