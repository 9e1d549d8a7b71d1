-- Mooring fields of every order with an exact mooring product (last mooring line wins).
WITH ${parsed_orders}
SELECT order_no, mooring_location, mooring_color, mooring_phone AS phone, boat_type, boat_color, town_permit_no
FROM parsed
