"""Households, moorings, contacts and payments of members, on hand-built orders. All people are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from bosun import config, schemas
from bosun.jobs import common
from bosun.plans import membership, payments
from bosun.plans.households import member_households, mooring_renewals
from builders import line, money, order, orders_df
from tables import data_dir

FAMILY = "2026 Family Membership"


def member(number: str, email: str | None, *others: str | None, modified: str = "2026-05-01T10:00:00.000Z", **kw) -> dict:
    form = [("Secondary Member Email", e) for e in others]
    return order(number, [line(FAMILY, form or None)], email=email, modified=modified, **kw)


def homes(df) -> dict:
    return {r.email: (r.household_id, r.emails, r.last_year) for r in member_households(df).collect()}


def test_a_chain_of_orders_is_one_household(spark):
    chain = [member(str(i), f"p{i:02d}@example.com", f" P{i + 1:02d}@Example.com\t", modified=f"{2023 + i % 4}-05-01T10:00:00.000Z") for i in range(50)]
    got = homes(orders_df(spark, chain))
    assert got == {f"p{i:02d}@example.com": ("p00@example.com", 51, 2026) for i in range(51)}


def test_shared_accounts_blank_emails_and_other_orders_link_nobody(spark):
    rows = [
        member("1", "frontdesk@example.org", "a@example.com"),
        member("2", "FrontDesk@example.org ", "b@example.com", None, "  "),
        member("3", "c@example.com", modified="2024-05-01T10:00:00.000Z"),
        order("4", [line("Cap", [("Secondary Member Email", "a@example.com")])], email="c@example.com"),
    ]
    assert homes(orders_df(spark, rows)) == {"a@example.com": ("a@example.com", 1, 2026), "b@example.com": ("b@example.com", 1, 2026), "c@example.com": ("c@example.com", 1, 2024)}


def test_households_of_the_feed_equal_a_plain_union(spark):
    orders = common.orders(spark, data_dir("odd"))
    parent: dict[str, str] = {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    years = defaultdict(int)
    for o in orders.collect():
        lines = [li for li in o.lineItems if (li.productName or "").endswith(config.MEMBERSHIP_SUFFIXES)]
        if not lines:
            continue
        answers = [e.value for li in lines for e in li.customizations or [] if e.label in ("Primary Email", "Secondary Member Email")]
        named = [e.strip().lower() for e in [o.customerEmail, *answers] if e and e.strip()]
        named = [e for e in named if e != "frontdesk@example.org"]
        for e in named:
            parent.setdefault(e, e)
            years[e] = max(years[e], int(o.modifiedOn[:4]))
            a, b = sorted((root(e), root(named[0])))
            parent[b] = a
    groups = defaultdict(list)
    for e in parent:
        groups[root(e)].append(e)
    want = {e: (min(g), len(g), max(years[x] for x in g)) for g in groups.values() for e in g}
    assert {r.email: (r.household_id, r.emails, r.last_year) for r in member_households(orders).collect()} == want


def mooring(number: str, email: str, row: str, year: int) -> dict:
    return order(number, [line(f"Water-{row}")], email=email, modified=f"{year}-05-01T10:00:00.000Z")


def test_lapsed_members_are_reached_through_their_latest_other_order(spark):
    rows = [
        member("1", "a@example.com", modified="2024-05-01T10:00:00.000Z"),
        member("2", "a@example.com", modified="2025-05-01T10:00:00.000Z", first="Old"),
        order("3", [line("Cap")], email="a@example.com", modified="2025-04-01T10:00:00.000Z", first="Before"),
        order("4", [line("Cap")], email="a@example.com", modified="2025-06-01T10:00:00.000Z", first="New"),
        member("5", "b@example.com", modified="2025-05-01T10:00:00.000Z", first="Bo"),
        member("6", "c@example.com", modified="2025-05-01T10:00:00.000Z"),
        order("7", [line("Cap")], email="c@example.com", modified="2026-06-01T10:00:00.000Z"),
    ]
    got = membership.lapsed_member_contacts(orders_df(spark, rows), 2026, (2024, 2025)).collect()
    assert {r.primary_email: (r.membership_order_no, r.membership_year, r.contact_order_no, r.name, r.phone) for r in got} == {
        "a@example.com": ("2", 2025, "4", "New Doe", "555-0100"),
        "b@example.com": ("5", 2025, None, "Bo Doe", ""),
    }


def test_payment_status_of_membership_orders(spark):
    orders = orders_df(spark, [member(str(i), f"m{i}@example.com", oid=f"o{i}") for i in range(7)])

    def record(i, voided=False, error=None, paid=True, month=1):
        payment = {"creditCardType": None, "provider": "CARDPAY", "paidOn": None, "externalTransactionId": f"ch_{i}", "processingFees": []}
        return {"salesOrderId": f"o{i}", "customerEmail": None, "paymentGatewayError": error, "modifiedOn": f"2026-{month:02d}-01T00:00:00.000Z", "voided": voided,
                "total": money("100.00"), "totalTaxes": None, "totalNetPayment": None, "discounts": [], "payments": [payment] if paid else []}

    records = [record(1), record(1, voided=True, month=2), record(2, error="card refused"), record(3, error=""), record(4), record(5), record(6, paid=False)]
    refunds = spark.createDataFrame([("o4", 60), ("o4", 40), ("o5", 99), (None, 500)], "order_id string, refund_amount int")
    got = payments.membership_payment_status(orders, spark.createDataFrame(records, schemas.COMMERCE_TRANSACTIONS), refunds, 2026).collect()
    assert {r.order_no: (r.status, int(r.refunded)) for r in got} == {
        "0": ("unpaid", 0), "1": ("voided", 0), "2": ("declined", 0), "3": ("paid", 0), "4": ("refunded", 100), "5": ("paid", 99), "6": ("unpaid", 0),
    }


def test_moorings_are_kept_moved_or_given_up_by_the_household(spark):
    rows = [
        member("1", "a@example.com", "partner@example.com"),
        mooring("10", "a@example.com", "Row A", 2025), mooring("11", "partner@example.com", "Row A", 2026),
        mooring("12", "b@example.com", "Row A", 2025), mooring("13", " B@example.com", "Row B", 2026), mooring("14", "b@example.com", "Row C", 2026),
        mooring("15", "c@example.com", "Row A", 2025),
        mooring("16", "frontdesk@example.org", "Row A", 2025), mooring("17", "frontdesk@example.org", "Row A", 2026),
    ]
    df = orders_df(spark, rows)
    got = {r.order_no: (r.status, r.current_rows) for r in mooring_renewals(df, 2026).collect()}
    assert got == {"10": ("kept", "Water-Row A"), "12": ("moved", "Water-Row B, Water-Row C"), "15": ("given_up", ""), "16": ("unknown", "")}
