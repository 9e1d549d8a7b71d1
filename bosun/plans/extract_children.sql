-- Children of every membership order with the entry after each as birth date.
WITH ${parsed_orders}
SELECT order_no, child_1_name, child_1_dob, child_2_name, child_2_dob, child_3_name, child_3_dob,
       child_4_name, child_4_dob, child_5_name, child_5_dob
FROM parsed
