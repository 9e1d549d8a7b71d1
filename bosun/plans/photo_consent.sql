-- Photo consent of every membership order.
WITH ${parsed_orders}
SELECT order_no, child_photo_approved FROM parsed
