-- Every order (any year) with a membership or mooring line, as parsed wide rows.
WITH ${parsed_orders}
SELECT order_no, primary_name, primary_email, home_address, home_phone, membership_type,
       child_photo_approved, mooring_location, mooring_services, year
FROM parsed
