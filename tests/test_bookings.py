"""Booking events: decoding, as-of enrichment, live state and ledgers.

The live state is checked against a one-row-per-id sequential model on
random event sequences. Names and emails are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bosun import schemas
from bosun.operators import bookings as ops
from bosun.plans import bookings as plan
from bosun.sources import webhooks
from builders import UTC, appointment, at, webhook


def hooks(spark, rows):
    return spark.createDataFrame(rows, schemas.WEBHOOK)


def versions(spark, rows):
    return spark.createDataFrame(rows, schemas.APPOINTMENTS)


def test_decode_last_id_wins_and_malformed_rejected(spark):
    b64 = base64.b64encode(b"action=scheduled&id=7").decode()
    rows = [
        webhook(1, at(1), "action=changed&id=1&id=2"),
        webhook(2, at(1), "action"),
        webhook(3, at(1), b64, b64=True),
        webhook(4, at(1), "not base64 !!", b64=True),
        webhook(5, at(1), "action=scheduled&id=x1"),
        webhook(6, at(1), "action=scheduled&id=5=6&calendarID=1"),
        webhook(6, at(1), "action=scheduled&id=5=6&calendarID=1"),
    ]
    got = {r.event_id: (r.valid, r.action, r.appointment_id) for r in webhooks.decode_schedule_webhooks(hooks(spark, rows)).collect()}
    assert got == {
        1: (True, "changed", 2),
        2: (False, None, None),
        3: (True, "scheduled", 7),
        4: (False, None, None),
        5: (False, None, None),
        6: (True, "scheduled", 5),
    }


def test_enrich_attaches_version_in_force(spark):
    v = versions(spark, [appointment(1, at(1), email="v1@example.com"), appointment(1, at(3), email="v2@example.com")])
    raw = hooks(
        spark,
        [
            webhook(1, at(1), "action=scheduled&id=1"),
            webhook(2, at(2), "action=changed&id=1"),
            webhook(3, at(4), "action=changed&id=1"),
            webhook(4, at(1), "action=changed&id=99"),
        ],
    )
    events = plan.booking_events(raw, v)
    got = {r.event_id: (r.found, r.email) for r in ops.enriched_view(events.enriched).collect()}
    assert got == {1: (True, "v1@example.com"), 2: (True, "v1@example.com"), 3: (True, "v2@example.com"), 4: (False, None)}
    routes = {r.event_id: r.route for r in plan.routes(events).collect()}
    assert routes[4] == "rejected" and routes[1] == "reservation_append"


ACTIONS = ("scheduled", "canceled", "changed", "rescheduled", "order.completed", "viewed")


def sequential_live(events):
    """One-row-per-id model: apply events in (received_at, event_id) order."""
    rows = {}
    for _, eid, action, aid in sorted(events, key=lambda e: (e[0], e[1])):
        if action == "scheduled":
            rows[aid] = eid
        elif action == "canceled":
            rows.pop(aid, None)
        elif action in ("changed", "rescheduled") and aid in rows:
            rows[aid] = eid
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.sampled_from(ACTIONS), st.integers(1, 2)),
        min_size=1,
        max_size=8,
    )
)
def test_live_state_matches_sequential_model(spark, seq):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    events = [(base + dt.timedelta(minutes=m), i + 1, a, aid) for i, (m, a, aid) in enumerate(seq)]
    v = versions(spark, [appointment(1, base - dt.timedelta(days=1)), appointment(2, base - dt.timedelta(days=1), forms=[[("Q", "A")]])])
    raw = hooks(spark, [webhook(eid, t, f"action={a}&id={aid}") for t, eid, a, aid in reversed(events)])
    state = plan.live_state(plan.booking_events(raw, v))
    got = {r.id: r.last_event_id for r in state.collect()}
    assert got == sequential_live(events)


def test_state_of_separate_batches_merges_to_whole_replay(spark):
    v = versions(spark, [appointment(1, at(1)), appointment(2, at(1))])
    rows = [
        webhook(1, at(2), "action=scheduled&id=1"),
        webhook(2, at(3), "action=canceled&id=1"),
        webhook(3, at(4), "action=scheduled&id=1"),
        webhook(4, at(2), "action=scheduled&id=2"),
        webhook(5, at(5), "action=changed&id=2"),
    ]
    whole = {r.id: r.last_event_id for r in plan.live_state(plan.booking_events(hooks(spark, rows), v)).collect()}
    parts = [ops.state_keys(plan.booking_events(hooks(spark, part), v).enriched.where("found")) for part in (rows[3:], rows[:3])]
    merged = ops.state_rows(ops.merge_states(parts[0].unionByName(parts[1])).where(ops.is_live()))
    assert {r.id: r.last_event_id for r in merged.collect()} == whole == {1: 3, 2: 5}


def test_ledger_only_for_cancel_with_forms_and_completed_orders(spark):
    v = versions(spark, [appointment(1, at(1), forms=[[("Sailor", "Kit")]]), appointment(2, at(1))])
    members = spark.createDataFrame([(2026, "sam@example.com")], "year int, email string")
    rows = [
        webhook(1, at(2), "action=canceled&id=1"),
        webhook(2, at(2), "action=canceled&id=2"),
        webhook(3, at(3), "action=order.completed&id=2"),
    ]
    ledger = plan.ledger_rows(plan.booking_events(hooks(spark, rows), v), members)
    got = {r.event_id: (r.action, r.member_status, r.list_price, r.class_name, r.year) for r in ledger.collect()}
    assert got == {1: ("canceled", "Member", "$50.0", "Kayak Rental", 2026), 3: ("order.completed", "Member", "$50.0", "Kayak Rental", 2026)}


def test_secondary_member_email_counts_as_member(spark):
    memberships = spark.createDataFrame(
        [(2026, "pat@example.com", "lee@example.com"), (2025, "old@example.com", "")],
        "year int, primary_email string, secondary_email string",
    )
    m = ops.member_emails(memberships)
    bookings = spark.createDataFrame(
        [(1, "lee@example.com", 2026), (2, "LEE@example.com", 2026), (3, "", 2025), (4, "old@example.com", 2026)],
        "id int, email string, year int",
    )
    got = {r.id: r.member_status for r in ops.verify_membership(bookings, m).collect()}
    assert got == {1: "Member", 2: "Non-Member", 3: "Non-Member", 4: "Non-Member"}


def test_roster_answers_keep_repeated_questions_apart(spark):
    forms = [[("Sailor Name", "Kit"), ("Boat", "Wren")], [("Sailor Name", "Max")]]
    v = versions(spark, [appointment(1, at(1), forms=forms, type="Race_Night - #2")])
    raw = hooks(spark, [webhook(1, at(2), "action=scheduled&id=1")])
    state = plan.live_state(plan.booking_events(raw, v))
    got = sorted((r.question, r.occurrence, r.position, r.answer, r.class_name) for r in plan.lesson_roster_answers(state).collect())
    assert got == [
        ("Boat", 1, 1, "Wren", "Race Night 2"),
        ("Sailor Name", 1, 0, "Kit", "Race Night 2"),
        ("Sailor Name", 2, 2, "Max", "Race Night 2"),
    ]
    wide = plan.lesson_rosters(state).first()
    assert [tuple(a) for a in wide.answers] == [("Sailor Name", 1, "Kit"), ("Boat", 1, "Wren"), ("Sailor Name", 2, "Max")]


def test_salted_asof_equals_plain_asof_for_a_hot_booking(spark):
    v = versions(spark, [appointment(1, at(d), email=f"v{d}@example.com") for d in (1, 3, 5, 7)])
    rows = [webhook(i, at(1 + i % 9, i % 24, i % 60), "action=changed&id=1") for i in range(1, 200)]
    rows += [webhook(1000 + i, at(2, i), f"action=scheduled&id={2 + i}") for i in range(5)]
    decoded = webhooks.decode_schedule_webhooks(hooks(spark, rows))
    plain = {(r.event_id, r.version.email if r.version else None) for r in ops.enrich_events(decoded, v).collect()}
    salted = {(r.event_id, r.version.email if r.version else None) for r in ops.enrich_events(decoded, v, rows_per_task=10).collect()}
    assert salted == plain
    assert len(plain) == 204
