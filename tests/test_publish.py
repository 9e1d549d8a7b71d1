"""Publishing: year overwrite, read-back, sorted text export, the hourly refresh and the booking stream."""

from __future__ import annotations

from pathlib import Path

import pytest

from pyspark.sql import functions as F

from bosun import schemas
from bosun.jobs import bookings as booking_jobs
from bosun.jobs import common
from bosun.plans import bookings as plan
from bosun.plans import refresh
from bosun.sinks import reports as sink
from bosun.sources.reports import scan_report
from bosun.streaming.bookings import BookingTables, start_booking_sync, sync_batch
from builders import appointment, at, webhook
from tables import data_dir

SCHEMA = "order_no string, primary_email string, year int"


def test_overwrite_replaces_only_its_year_and_empty_clears_it(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = spark.createDataFrame([("1", "a@example.com", 2025), ("2", "b@example.com", 2026)], SCHEMA)
    for y in (2025, 2026):
        sink.overwrite_report(rows, path, y)
    new = spark.createDataFrame([("3", "c@example.com", 2026)], SCHEMA)
    assert sink.overwrite_report(new, path, 2026) == 1
    assert sink.overwrite_report(new, path, 2026) == 1
    schema = rows.schema
    got = sorted((r.order_no, r.year) for r in scan_report(spark, path, schema).collect())
    assert got == [("1", 2025), ("3", 2026)]
    empty = spark.createDataFrame([], SCHEMA)
    assert sink.overwrite_report(empty, path, 2026) == 0
    assert sorted(r.order_no for r in scan_report(spark, path, schema).collect()) == ["1"]
    assert scan_report(spark, path, schema, year=2031).count() == 0
    assert scan_report(spark, str(tmp_path / "never"), schema, year=2026).count() == 0


def test_text_export_is_sorted_with_header_and_reproducible(spark, tmp_path):
    rows = spark.createDataFrame([("2", 'say "hi"', 2026), ("1", None, 2026), ("10", "x", 2026)], SCHEMA).repartition(3)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    sink.export_csv(rows, a, ["order_no"])
    sink.export_csv(rows.repartition(2), b, ["order_no"])

    def text(path):
        return "".join(p.read_text() for p in sorted(Path(path).glob("part-*")))

    assert text(a) == text(b)
    assert text(a).splitlines() == [
        '"order_no","primary_email","year"',
        '"1","","2026"',
        '"10","x","2026"',
        '"2","say ""hi""","2026"',
    ]


def test_hourly_refresh_publishes_each_report_and_is_idempotent(spark, tmp_path):
    root = data_dir("sf0.01")
    args = (common.orders(spark, root), common.commerce(spark, root), common.balance(spark, root), 2026, str(tmp_path / "out"))
    first = refresh.refresh_year(*args)
    second = refresh.refresh_year(*args)
    assert [(s.report, s.row_count, s.ok) for s in first] == [(s.report, s.row_count, s.ok) for s in second]
    assert all(s.ok for s in first) and [s.report for s in first] == list(refresh.REPORTS)
    from bosun.jobs import orders as order_jobs

    assert first[1].row_count == order_jobs.memberships_report(spark, root).count()


def test_booking_stream_equals_batch_after_restart(spark, tmp_path):
    root = data_dir("odd")
    raw = common.booking_webhooks(spark, root)
    versions = common.appointments(spark, root)
    members = booking_jobs.members(spark, root)
    landing = tmp_path / "landing"
    days = [r.d for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    cut = days[len(days) // 2]
    # First half of the deliveries, one stream run, then the rest and a restart from the checkpoint.
    raw.where(F.to_date("received_at") < F.lit(cut)).repartition(3).write.mode("append").parquet(str(landing))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_booking_sync(spark, str(landing), lambda: versions, lambda: members, out, ckpt, max_files_per_trigger=1, buckets=4).awaitTermination()
    raw.where(F.to_date("received_at") >= F.lit(cut)).repartition(2).write.mode("append").parquet(str(landing))
    start_booking_sync(spark, str(landing), lambda: versions, lambda: members, out, ckpt, max_files_per_trigger=1, buckets=4).awaitTermination()

    tables = BookingTables(spark, out)
    events = plan.booking_events(raw, versions)
    batch_state = {(r.id, r.last_event_id) for r in plan.live_state(events).collect()}
    stream_state = {(r.id, r.last_event_id) for r in tables.live_state().collect()}
    assert stream_state == batch_state
    batch_routes = {tuple(r) for r in plan.routes(events).collect()}
    assert {tuple(r) for r in tables.routes().collect()} == batch_routes
    batch_ledger = sorted(r.event_id for r in plan.ledger_rows(events, members).collect())
    assert sorted(r.event_id for r in tables.ledger().collect()) == batch_ledger


def test_booking_stream_publishes_rosters_and_ledger_destinations(spark, tmp_path):
    root = data_dir("sf0.001")
    raw = common.booking_webhooks(spark, root)
    versions = common.appointments(spark, root)
    members = booking_jobs.members(spark, root)
    landing = str(tmp_path / "landing")
    raw.repartition(2).write.parquet(landing)
    out = str(tmp_path / "out")
    start_booking_sync(spark, landing, lambda: versions, lambda: members, out, str(tmp_path / "ckpt"), max_files_per_trigger=1, buckets=4).awaitTermination()
    tables = BookingTables(spark, out)
    events = plan.booking_events(raw, versions)
    want = {(r.year, r.destination, r.row_count) for r in plan.destination_counts(plan.live_state(events)).collect()}
    published = spark.read.parquet(tables.path("rosters")).groupBy("year", "destination").count()
    assert {(r.year, r.destination, r["count"]) for r in published.collect()} == want
    ledger_want = {(r.year, r.class_name, r.row_count) for r in plan.ledger_destination_counts(plan.ledger_rows(events, members)).collect()}
    ledger = spark.read.parquet(tables.path("ledger")).groupBy("year", "class_name").count()
    assert {(r.year, r.class_name, r["count"]) for r in ledger.collect()} == ledger_want


def test_bookings_and_members_that_land_later_are_picked_up(spark, tmp_path):
    # Bookings, people and the broken delivery are made up for the test.
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    booked, members = [appointment(1, at(1), forms=[[("Sailor", "Kit")]])], []

    def run(*events):
        spark.createDataFrame(list(events), schemas.WEBHOOK).coalesce(1).write.mode("append").parquet(landing)
        start_booking_sync(
            spark,
            landing,
            lambda: spark.createDataFrame(booked, schemas.APPOINTMENTS),
            lambda: spark.createDataFrame(members, "year int, email string"),
            out,
            ckpt,
            buckets=4,
        ).awaitTermination()
        tables = BookingTables(spark, out)
        rosters = {(r.order_id, r.destination, r.member_status) for r in spark.read.parquet(tables.path("rosters")).collect()}
        return {r.event_id: r.route for r in tables.routes().collect()}, rosters

    first = run(webhook(1, at(2), "action=scheduled&id=1"), webhook(2, at(2), "action=scheduled&id=2"), webhook(3, at(2), "broken"))
    assert first == ({1: "roster_append", 2: "rejected", 3: "rejected"}, {(1, "Kayak Rental", "Non-Member")})
    kept = sorted((tmp_path / "out" / "rosters").glob("*/destination=Kayak Rental/*.parquet"))

    booked.append(appointment(2, at(1), email="lee@example.com"))
    members.append((2026, "lee@example.com"))
    second = run(webhook(4, at(3), "action=viewed&id=2"))
    assert second[0] == {1: "roster_append", 2: "reservation_append", 3: "rejected", 4: "ignored"}
    assert second[1] == {(1, "Kayak Rental", "Non-Member"), (2, "Reservations", "Member")}
    assert sorted((tmp_path / "out" / "rosters").glob("*/destination=Kayak Rental/*.parquet")) == kept  # an untouched roster keeps its files

    third = run(webhook(5, at(4), "action=canceled&id=1"), webhook(1, at(2), "action=scheduled&id=1"))
    assert third[1] == {(2, "Reservations", "Member")}
    assert [r.event_id for r in BookingTables(spark, out).ledger().collect()] == [5]


def test_append_batch_replaces_its_own_batch_only(spark, tmp_path):
    path = str(tmp_path / "ledger")
    rows = spark.createDataFrame([(1, 2026, "Race 1"), (2, 2026, "Kayak")], "event_id long, year int, class_name string")
    sink.append_report_rows(rows, path, 0, ["year", "class_name"])
    sink.append_report_rows(rows.limit(1), path, 1, ["year", "class_name"])
    sink.append_report_rows(rows.limit(1), path, 1, ["year", "class_name"])
    assert spark.read.parquet(path).count() == 3


def test_wide_rosters_one_column_per_question(spark, tmp_path):
    rosters = spark.createDataFrame(
        [
            (2026, "Race 1", 1, "Kit", [("Boat", 1, "Wren"), ("Crew", 1, "2"), ("Boat", 2, "Tern")]),
            (2026, "Race 1", 2, "Max", [("Crew", 1, "3"), ("Sail", 1, "7"), ("Boat", 1, "Gull")]),
            (2026, "Learn", 3, "Lee", [("Age", 1, "9"), ("Age (2)", 1, "x"), ("Age", 2, "10")]),
        ],
        "year int, class_name string, order_id long, name string, "
        "answers array<struct<question:string,occurrence:int,answer:string>>",
    )
    written = sink.write_wide_rosters(rosters, str(tmp_path / "wide"))
    assert sorted(written) == [(2026, "Learn"), (2026, "Race 1")]
    race = spark.read.parquet(str(tmp_path / "wide" / "year=2026" / "class_name=Race 1"))
    # Columns follow the earliest position each question takes in any booking.
    assert race.columns == ["order_id", "name", "Boat", "Crew", "Sail", "Boat (2)"]
    assert {tuple(r) for r in race.collect()} == {(1, "Kit", "Wren", "2", None, "Tern"), (2, "Max", "Gull", "3", "7", None)}
    learn = spark.read.parquet(str(tmp_path / "wide" / "year=2026" / "class_name=Learn"))
    assert learn.columns == ["order_id", "name", "Age", "Age (2)", "Age (2) [2]"]
    together = {r.order_id: r.asDict() for r in sink.read_wide_rosters(spark, str(tmp_path / "wide"), written).collect()}
    assert {i: (r["year"], r["class_name"], r["Boat"], r["Age"]) for i, r in together.items()} == {
        1: (2026, "Race 1", "Wren", None), 2: (2026, "Race 1", "Gull", None), 3: (2026, "Learn", None, "9")
    }
    assert sink.read_wide_rosters(spark, str(tmp_path / "none"), []).count() == 0


def test_order_pages_are_read_with_their_schema(spark, tmp_path):
    import json

    from bosun.sources.tables import read_order_pages
    from builders import line, order

    # Two made-up landed pages of the shop's order feed.
    pages = tmp_path / "pages"
    pages.mkdir()
    for n, numbers in enumerate((["1", "2"], ["3"])):
        docs = []
        for num in numbers:
            d = order(num, [line("2026 Family Membership")])
            d.pop("fetchedAt")
            docs.append(d)
        page = {"result": docs, "pagination": {"hasNextPage": n == 0, "nextPageUrl": None}}
        (pages / f"page-{n}.json").write_text(json.dumps(page, indent=2))
    got = read_order_pages(spark, str(pages))
    assert sorted(r.orderNumber for r in got.collect()) == ["1", "2", "3"]
    assert got.schema["lineItems"].dataType.elementType["customizations"] is not None


def test_transaction_pages_and_balance_records(spark, tmp_path):
    import json

    from bosun.operators.sets import union_all
    from bosun.sources.tables import read_balance_history, read_transaction_pages

    # Made-up landed pages and processor records.
    doc = {
        "salesOrderId": "s1",
        "customerEmail": "pat@example.com",
        "voided": False,
        "paymentGatewayError": None,
        "modifiedOn": "2026-02-01T00:00:00.000Z",
        "total": {"value": "10.00", "currency": "USD"},
        "totalTaxes": {"value": "0.00", "currency": "USD"},
        "totalNetPayment": {"value": "9.50", "currency": "USD"},
        "discounts": [],
        "payments": [{"creditCardType": "VISA", "provider": "CARDPAY", "paidOn": "2026-02-01T00:00:00.000Z",
                      "externalTransactionId": "ch_1", "processingFees": [{"amount": {"value": "0.50", "currency": "USD"}}]}],
    }
    (tmp_path / "tx").mkdir()
    (tmp_path / "tx" / "p0.json").write_text(json.dumps({"documents": [doc, doc], "pagination": {"hasNextPage": False}}))
    tx = read_transaction_pages(spark, str(tmp_path / "tx"))
    assert tx.count() == 2 and tx.first().payments[0].processingFees[0].amount.value == "0.50"
    (tmp_path / "bal").mkdir()
    rec = {"id": "txn_1", "description": "Charge for pat@example.com", "reporting_category": "charge", "type": "charge",
           "source": "ch_1", "created": 1769904000, "available_on": 1770076800, "amount": 1000, "fee": 59}
    (tmp_path / "bal" / "b.json").write_text(json.dumps(rec) + "\n" + json.dumps(rec | {"id": "txn_2"}) + "\n")
    bal = read_balance_history(spark, str(tmp_path / "bal"))
    assert sorted(r.id for r in union_all([bal, bal.where("id = 'txn_1'")]).collect()) == ["txn_1", "txn_1", "txn_2"]


def test_state_store_stream_equals_batch_after_restart(spark, tmp_path):
    from bosun.streaming.bookings import current_state, start_appointment_state_stream

    root = data_dir("odd")
    raw = common.booking_webhooks(spark, root)
    versions = common.appointments(spark, root)
    landing = tmp_path / "landing"
    days = [r.d for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    cut = days[len(days) // 2]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    raw.where(F.to_date("received_at") < F.lit(cut)).repartition(2).write.mode("append").parquet(str(landing))
    start_appointment_state_stream(spark, str(landing), out, ckpt, max_files_per_trigger=1).awaitTermination()
    # Late and new deliveries arrive after a restart from the same checkpoint.
    raw.where(F.to_date("received_at") >= F.lit(cut)).repartition(2).write.mode("append").parquet(str(landing))
    start_appointment_state_stream(spark, str(landing), out, ckpt, max_files_per_trigger=1).awaitTermination()
    batch = {(r.id, r.last_event_id, r.valid_from) for r in plan.live_state(plan.booking_events(raw, versions)).collect()}
    stream = {(r.id, r.last_event_id, r.valid_from) for r in current_state(spark, out, versions).collect()}
    assert stream == batch


def test_hourly_refresh_isolates_a_failing_report(spark, tmp_path):
    root = data_dir("sf0.01")
    broken = spark.createDataFrame([], "unexpected int")
    statuses = refresh.refresh_year(common.orders(spark, root), broken, common.balance(spark, root), 2026, str(tmp_path / "out"))
    got = {s.report: s.ok for s in statuses}
    assert got == {"orders": True, "memberships": True, "moorings": True, "commerce_transactions": False, "balance_transactions": True}
    assert [s.row_count for s in statuses if s.report == "commerce_transactions"] == [0]


def test_a_failed_write_keeps_the_published_year(spark, tmp_path):
    path = str(tmp_path / "report")
    rows = spark.createDataFrame([(str(i), "a@example.com", 2026) for i in range(7)], SCHEMA)
    sink.overwrite_report(rows, path, 2026)
    broken = rows.withColumn("order_no", F.when(F.col("order_no") == "5", F.raise_error(F.lit("stop"))).otherwise(F.col("order_no")))
    with pytest.raises(Exception, match="stop"):
        sink.overwrite_report(broken.repartition(3), path, 2026)
    assert scan_report(spark, path, rows.schema, year=2026).count() == 7


def test_refresh_goes_on_without_a_feed_and_keeps_years_apart(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "out")

    def missing():
        return spark.read.parquet(str(tmp_path / "nowhere"))

    feeds = (lambda: common.orders(spark, root), lambda: common.commerce(spark, root), lambda: common.balance(spark, root))
    first = refresh.refresh_year(*feeds, 2025, out)
    assert all(s.ok for s in first)
    without_orders = {s.report: s for s in refresh.refresh_year(missing, *feeds[1:], 2025, out)}
    assert {k for k, s in without_orders.items() if s.ok} == {"commerce_transactions", "balance_transactions"}
    assert {k: s.row_count for k, s in without_orders.items()} == {s.report: s.row_count for s in first}
    refresh.refresh_year(*feeds, 2026, out)
    assert sink.published_count(spark, f"{out}/memberships", 2025) == first[1].row_count
    assert sink.published_count(spark, f"{out}/memberships", 2026) > 0


def test_a_batch_leaves_the_buckets_of_other_bookings_alone(spark, tmp_path):
    # Bookings and events are made up for the test.
    versions = spark.createDataFrame([appointment(i, at(1), forms=[[("Sailor", "Kit")]]) for i in range(40)], schemas.APPOINTMENTS)
    members = spark.createDataFrame([], "year int, email string")
    out = str(tmp_path / "out")

    def sync(batch_id, *events):
        return sync_batch(spark, spark.createDataFrame(list(events), schemas.WEBHOOK), versions, members, out, batch_id, buckets=16)

    def current(table):
        return {str(p) for p in table.table.partitions().values()}

    sync(0, *[webhook(i, at(2), f"action=scheduled&id={i}") for i in range(40)])
    tables = BookingTables(spark, out)
    state, seen = current(tables.state), current(tables.seen)
    for _ in range(2):  # the second time stands for a batch that runs again after a failure
        sync(1, webhook(100, at(3), "action=canceled&id=7"))
        assert len(current(tables.state) - state) == len(current(tables.seen) - seen) == 1
        assert {r.id for r in tables.live_state().collect()} == set(range(40)) - {7}
        assert spark.read.parquet(tables.path("rosters")).count() == 39


def test_questions_that_clash_with_columns_get_names_of_their_own(spark, tmp_path):
    # The booking and its answers are made up for the test.
    answers = [("Boat Name", 1, "Wren"), ("Boat name", 1, "Tern"), ("Email", 1, "kit@example.com"), ("Year", 1, "3")]
    row = (2026, "Race 1", 1, "sam@example.com", answers)
    rosters = spark.createDataFrame([row], "year int, class_name string, order_id long, email string, answers array<struct<question:string,occurrence:int,answer:string>>")
    sink.write_wide_rosters(rosters, str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide" / "year=2026" / "class_name=Race 1"))
    assert wide.columns == ["order_id", "email", "Boat Name", "Boat name [2]", "Email [2]", "Year [2]"]
    assert tuple(wide.first()) == (1, "sam@example.com", "Wren", "Tern", "kit@example.com", "3")
