-- Lines with a second address line that is neither null nor empty.
SELECT id, billing_address2 FROM order_lines WHERE billing_address2 IS NOT NULL AND billing_address2 <> ''
