-- Live bookings after all events: scheduled with no later cancellation, values of the last change.
WITH ${booking_events}
SELECT id, last_event_id, valid_from, email, type, datetime, has_forms FROM state
