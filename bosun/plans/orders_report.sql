-- Orders of the report year with a membership or a mooring: one row per order, 32 columns.
WITH ${parsed_orders}
SELECT order_no, primary_name, primary_email, secondary_name, secondary_email, membership_type, renewal_type,
       fulfillment, price, discount, home_address, home_phone, cell_phone, emergency_contact, emergency_phone,
       child_1_name, child_1_dob, child_2_name, child_2_dob, child_3_name, child_3_dob,
       child_4_name, child_4_dob, child_5_name, child_5_dob, child_photo_approved,
       mooring_location, mooring_color, boat_type, boat_color, town_permit_no, mooring_services
FROM parsed
