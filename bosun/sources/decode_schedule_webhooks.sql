-- Decoded booking notifications, one per event id.
WITH ${booking_events}
SELECT event_id, received_at, valid, action, appointment_id FROM events
