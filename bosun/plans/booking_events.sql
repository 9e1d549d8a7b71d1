-- Decoded and enriched booking events (shared CTEs; the version is found with an ASOF join).
raw AS (SELECT DISTINCT * FROM booking_webhooks),
bodies AS (
    SELECT event_id, received_at,
           CASE WHEN isBase64Encoded THEN TRY(decode(from_base64(body))) ELSE body END AS text
    FROM raw
),
params AS (
    SELECT event_id, received_at, text,
           list_transform(string_split(text, '&'), lambda p: {'name': split_part(p, '=', 1), 'value': split_part(p, '=', 2), 'has_eq': contains(p, '=')}) AS ps
    FROM bodies
),
decoded AS (
    SELECT event_id, received_at,
           text IS NOT NULL
             AND list_bool_and(list_transform(ps, lambda p: p.has_eq))
             AND list_filter(ps, lambda p: p.name = 'action')[-1].value IS NOT NULL
             AND TRY_CAST(list_filter(ps, lambda p: p.name = 'id')[-1].value AS BIGINT) IS NOT NULL AS valid,
           list_filter(ps, lambda p: p.name = 'action')[-1].value AS action_text,
           TRY_CAST(list_filter(ps, lambda p: p.name = 'id')[-1].value AS BIGINT) AS id_value
    FROM params
),
events AS (
    SELECT event_id, received_at, coalesce(valid, FALSE) AS valid,
           CASE WHEN coalesce(valid, FALSE) THEN action_text END AS action,
           CASE WHEN coalesce(valid, FALSE) THEN id_value END AS appointment_id
    FROM decoded
),
versions AS (SELECT DISTINCT ON (id, valid_from) * FROM appointments),
enriched AS (
    SELECT e.event_id, e.received_at, e.action, e.appointment_id, v.id IS NOT NULL AS found,
           v.valid_from, v.firstName, v.lastName, v.email, v.phone, v.type, v.datetime, v.date, v.time, v.endTime,
           v.price, v.amountPaid, v.paid, coalesce(len(v.forms) > 0, FALSE) AS has_forms
    FROM (SELECT * FROM events WHERE valid) e
    ASOF LEFT JOIN versions v ON e.appointment_id = v.id AND e.received_at >= v.valid_from
),
keyed AS (
    SELECT *, CAST(epoch_us(received_at) AS HUGEINT) * 100000000000 + event_id AS k FROM enriched WHERE found
),
live AS (
    SELECT appointment_id,
           max(k) FILTER (WHERE action = 'scheduled') AS k_sched,
           max(k) FILTER (WHERE action = 'canceled') AS k_cancel,
           arg_max(event_id, k) FILTER (WHERE action IN ('scheduled', 'rescheduled', 'changed')) AS last_event_id
    FROM keyed GROUP BY appointment_id
),
state AS (
    SELECT l.appointment_id AS id, l.last_event_id, k.valid_from, k.firstName, k.lastName, k.email, k.phone, k.type,
           k.datetime, k.date, k.time, k.endTime, k.has_forms
    FROM live l JOIN keyed k ON k.event_id = l.last_event_id
    WHERE l.k_sched IS NOT NULL AND (l.k_cancel IS NULL OR l.k_cancel < l.k_sched)
)
