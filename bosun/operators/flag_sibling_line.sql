-- Every stored line with whether its order number has a mooring-service line.
SELECT id, order_number,
       EXISTS (SELECT 1 FROM order_lines s WHERE s.order_number = l.order_number AND s.product_name ILIKE '%mooring services%') AS has_service
FROM order_lines l
