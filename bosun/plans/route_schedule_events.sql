-- Route of every distinct booking event by action and forms; undecodable or unknown events are rejected.
WITH ${booking_events}
SELECT ev.event_id, ev.appointment_id, ev.action,
       CASE WHEN en.found THEN en.has_forms END AS has_forms,
       CASE WHEN NOT coalesce(en.found, FALSE) THEN 'rejected'
            WHEN ev.action = 'scheduled' THEN CASE WHEN en.has_forms THEN 'roster_append' ELSE 'reservation_append' END
            WHEN ev.action = 'canceled' THEN CASE WHEN en.has_forms THEN 'delete_and_ledger' ELSE 'delete' END
            WHEN ev.action IN ('rescheduled', 'changed') THEN 'update'
            WHEN ev.action = 'order.completed' THEN 'ledger'
            ELSE 'ignored' END AS route
FROM events ev LEFT JOIN enriched en ON en.event_id = ev.event_id
