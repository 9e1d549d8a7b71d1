-- Valid booking events with the version in force when they arrived.
WITH ${booking_events}
SELECT event_id, received_at, action, appointment_id, found, valid_from, type, email, datetime,
       CASE WHEN found THEN has_forms END AS has_forms
FROM enriched
