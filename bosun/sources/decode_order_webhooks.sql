-- Order deliveries: accepted when the (decoded) body is one JSON object.
WITH raw AS (SELECT DISTINCT * FROM order_webhooks),
bodies AS (
    SELECT event_id, received_at,
           CASE WHEN isBase64Encoded THEN TRY(decode(from_base64(body))) ELSE body END AS text
    FROM raw
),
checked AS (
    SELECT *, coalesce(TRY(json_valid(text)) AND TRY(json_type(CAST(text AS JSON))) = 'OBJECT', FALSE) AS accepted FROM bodies
)
SELECT event_id, received_at, accepted,
       CASE WHEN accepted THEN CAST(text AS JSON)->>'orderNumber' END AS order_number,
       CASE WHEN accepted THEN CAST(text AS JSON)->>'customerEmail' END AS customer_email,
       CASE WHEN accepted AND json_type(CAST(text AS JSON), '$.lineItems') = 'ARRAY'
            THEN CAST(json_array_length(CAST(text AS JSON), '$.lineItems') AS INTEGER) END AS line_count,
       CASE WHEN accepted THEN coalesce(json_type(CAST(text AS JSON), '$.modifiedOn') NOT IN ('NULL'), FALSE) END AS has_modified_on
FROM checked
