-- Earlier membership orders whose email bought nothing in the report year (null-safe, case-sensitive).
WITH ${parsed_orders},
current_buyers AS (
    SELECT DISTINCT customerEmail AS email FROM latest
    WHERE CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) >= TIMESTAMP '${year}-01-01'
      AND CAST(regexp_extract(modifiedOn, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+') AS TIMESTAMP) < TIMESTAMP '${next_year}-01-01'
)
SELECT order_no, primary_name, primary_email, secondary_name, secondary_email, membership_type, renewal_type,
       home_address, home_phone, cell_phone, emergency_contact, emergency_phone,
       child_1_name, child_1_dob, child_2_name, child_2_dob, child_3_name, child_3_dob,
       child_4_name, child_4_dob, child_5_name, child_5_dob, year AS order_year
FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM current_buyers c WHERE c.email IS NOT DISTINCT FROM p.customer_email)
