"""Hand-made cases of delivery validity, refunds, monthly statements and class seats."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from bosun import schemas
from bosun.operators.ingest import resolve_conflicts
from bosun.plans import bookings, payments
from bosun.sources.webhooks import decode_order_webhooks

# Delivery bodies made up for the test: what is and what isn't one JSON object.
BODIES = {
    '{"orderNumber": "1"}': True,
    ' \n{"orderNumber": "1"} ': True,
    '{"orderNumber": "1"} trailing': False,
    '{"orderNumber": "1"} {"orderNumber": "2"}': False,
    '{"orderNumber": "1"}, {"orderNumber": "2"}': False,
    '{"orderNumber": "1"}], [{"a": 1}': False,
    '{"orderNumber": "1"}}': False,
    '{"orderNumber": "1", "lineItems": [{"id": "a", "quantity": "2"}], "testmode": "false"}': True,
    '{"orderNumber": "1", "lineItems": [{"id": "a", "quantity": 2.0}], "testmode": false}': True,
    '{"orderNumber": ': False,
    "[]": False,
    '"{}"': False,
    "null": False,
    "": False,
}


def test_only_one_json_object_is_accepted(spark):
    rows = [(i, dt.datetime(2026, 1, 1), False, body) for i, body in enumerate(BODIES)]
    raw = spark.createDataFrame(rows, "event_id long, received_at timestamp, isBase64Encoded boolean, body string")
    found = {r["event_id"]: r for r in decode_order_webhooks(raw).collect()}
    assert [found[i]["accepted"] for i in range(len(BODIES))] == list(BODIES.values())
    for i, body in enumerate(BODIES):
        if "quantity" in body:
            assert (found[i]["order"]["lineItems"][0]["quantity"], found[i]["order"]["testmode"]) == (2, False)


@pytest.mark.parametrize("n", [2, 8])
def test_a_chain_of_overlapping_deliveries_is_stored_as_in_sequence(spark, n):
    rows = [(i, dt.datetime(2026, 1, 1, 0, i), [f"l{i}", f"l{i + 1}"]) for i in range(n)]
    chain = spark.createDataFrame(rows, "event_id long, received_at timestamp, ids array<string>")
    assert sorted(r["event_id"] for r in resolve_conflicts(chain, lambda df: df.checkpoint()).collect()) == list(range(0, n, 2))


def movement(spark, rows):
    names = ("id", "type", "source", "created", "amount", "fee")
    full = [{**dict.fromkeys(schemas.BALANCE_TRANSACTIONS.names), **dict(zip(names, r, strict=True))} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in schemas.BALANCE_TRANSACTIONS.names) for r in full], schemas.BALANCE_TRANSACTIONS)


DAY = 86_400


def test_refunds_are_traced_across_years(spark):
    moves = movement(
        spark,
        [("m1", "charge", "ch1", 0, 5000, 100), ("m2", "charge", "ch1", DAY, 900, 0), ("m3", "refund", "re1", 400 * DAY, -2000, 0), ("m4", "refund", "re2", 0, -1, 0), ("m5", "refund", None, 0, -1, 0), ("m6", "charge", None, 0, 7, 0)],
    )
    refunds = spark.createDataFrame([("re1", "ch1"), ("re2", None)], "id string, charge string")
    pays = spark.createDataFrame([("o2", [("ch1",)]), ("o1", [(None,), ("ch1",)])], "salesOrderId string, payments array<struct<externalTransactionId: string>>")
    orders = spark.createDataFrame([("o1", "77", "a@example.com")], "id string, orderNumber string, customerEmail string")
    found = {r["movement_id"]: r for r in payments.refund_ledger(moves, refunds, pays, orders).collect()}
    assert set(found) == {"m3", "m4", "m5"}
    r = found["m3"]
    assert (r["refunded_on"], r["refund_amount"], r["charged_on"], r["charged_amount"]) == (dt.date(1971, 2, 5), Decimal("20.00"), dt.date(1970, 1, 1), Decimal("50.00"))
    assert (r["order_id"], r["order_no"], r["matched"]) == ("o1", "77", "order")
    assert (found["m4"]["matched"], found["m5"]["matched"]) == ("none", "none")


def test_statement_has_every_month_and_carries_the_balance(spark):
    moves = movement(spark, [("a", "charge", None, 0, 1000, 30), ("b", "refund", None, 10, -200, 0), ("c", "payout", None, 65 * DAY, -500, 0), ("d", "tax", None, 65 * DAY, -5, 1)])
    rows = [tuple(map(str, r)) for r in payments.processor_monthly_statement(moves).orderBy("month").collect()]
    assert rows == [
        ("1970-01-01", "0.00", "10.00", "-2.00", "0.00", "0.00", "0.30", "7.70", "7.70"),
        ("1970-02-01", "7.70", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "7.70"),
        ("1970-03-01", "7.70", "0.00", "0.00", "-5.00", "-0.05", "0.01", "-5.06", "2.64"),
    ]
    assert payments.processor_monthly_statement(moves.limit(0)).count() == 0


def test_seats_and_wide_answers(spark):
    answers = json.dumps([{"values": [{"name": "Sailor Name", "value": "Ann"}, {"name": "Sailor Name", "value": ""}]}, {"values": None}, None, {"values": [{"name": "Goals", "value": "fun"}]}])
    kind = "array<struct<values: array<struct<name: string, value: string>>>>"
    state = spark.sql(
        f"""select id, id <> 3 as has_forms, struct('A' as firstName, 'B' as lastName, 'e' as email, 'p' as phone, 'd' as date,
        'Class_1!' as type, '2026-05-01T23:30:00-0400' as datetime, from_json('{answers}', '{kind}') as forms) as version
        from values (1), (2), (3) t(id)"""
    )
    sessions = spark.createDataFrame([(1, "Class_1!", "2026-05-01T09:00:00-0400", 1), (2, "Other", "2026-05-02T09:00:00-0400", 4)], schemas.CLASS_SESSIONS)
    found = sorted(tuple(map(str, r)) for r in bookings.class_capacity(state, sessions).collect())
    assert found == [("Class_1!", "2026-05-01", "2", "1", "-1"), ("Other", "2026-05-02", "0", "4", "4")]
    rows = bookings.pivot_form_answers(state).orderBy("order_id").collect()
    assert [(r["order_id"], r["sailor_name"], r["second_sailor"], r["goals"], r["diet"]) for r in rows] == [(1, "Ann", "", "fun", None), (2, "Ann", "", "fun", None)]
