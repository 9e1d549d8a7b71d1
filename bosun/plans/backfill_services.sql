-- Mooring orders of the report year: own service line, and service counting separate service-only orders.
WITH ${parsed_orders},
service_only AS (
    SELECT DISTINCT customer_email FROM parsed
    WHERE mooring_services = 'Yes' AND mooring_location = '' AND customer_email IS NOT NULL
)
SELECT p.order_no, p.mooring_services AS own_service,
       CASE WHEN p.mooring_services = 'Yes' OR s.customer_email IS NOT NULL THEN 'Yes' ELSE 'No' END AS services
FROM parsed p LEFT JOIN service_only s ON s.customer_email = p.customer_email
WHERE p.mooring_location <> ''
