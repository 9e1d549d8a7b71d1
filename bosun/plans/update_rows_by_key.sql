-- Rows published by scheduling, after every change (cancellations not applied).
WITH ${booking_events},
pub AS (
    SELECT appointment_id, arg_max(event_id, k) FILTER (WHERE action IN ('scheduled', 'rescheduled', 'changed')) AS eid,
           count(*) FILTER (WHERE action = 'scheduled') AS n_sched
    FROM keyed GROUP BY appointment_id
)
SELECT p.appointment_id AS id, k.datetime, k.date, k.email FROM pub p JOIN keyed k ON k.event_id = p.eid WHERE p.n_sched > 0
