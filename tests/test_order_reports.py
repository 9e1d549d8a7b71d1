"""Edge cases of the order reports, on small hand-built orders (names and emails are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bosun import config
from bosun.functions import text
from bosun.operators import orders as order_ops
from bosun.plans import membership
from bosun.sources.orders import scan_orders
from builders import UTC, line, order, orders_df

FAMILY = "2026 Family Membership"


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_address_skips_null_second_line_but_keeps_empty_one(spark):
    df = orders_df(spark, [order("1", [line(FAMILY)], address2=None), order("2", [line(FAMILY)], address2="")])
    got = {r.order_no: r.address for r in order_ops.project_order_header(df).collect()}
    assert got == {"1": "1 Main, Town, MA 01000", "2": "1 Main , Town, MA 01000"}


def test_empty_primary_address_answer_replaces_billing_address(spark):
    df = orders_df(spark, [order("1", [line(FAMILY, [("Primary Address", "")])])])
    assert one(membership.memberships_report(df, 2026)).home_address == ""


def test_last_answer_wins_across_membership_lines(spark):
    first = line("2025 Family Membership", [("Cell Phone", " 555-1 ")])
    second = line("2026 Partner Membership", [("Home Phone", "555-2")])
    row = one(membership.memberships_report(orders_df(spark, [order("1", [first, second])]), 2026))
    assert (row.membership_type, row.cell_phone, row.home_phone) == ("2026 Partner Membership", "555-1", "555-2")


def test_null_form_line_keeps_earlier_answers(spark):
    first = line(FAMILY, [("Emergency Contact Name", "Lee")])
    second = line("2026 Junior Membership", None)
    row = one(membership.memberships_report(orders_df(spark, [order("1", [first, second])]), 2026))
    assert (row.membership_type, row.emergency_contact) == ("2026 Junior Membership", "Lee")


def test_mooring_phone_overrides_home_phone_in_memberships_but_not_history(spark):
    mem = line(FAMILY, [("Home Phone", "555-0001")])
    moor = line("Shoreline", [("Phone", " 555 ")])
    df = orders_df(spark, [order("1", [mem, moor])])
    assert one(membership.memberships_report(df, 2026)).home_phone == " 555 "
    assert one(membership.membership_history(df, [2026])).home_phone == "555-0001"


def test_child_birth_date_is_next_entry_of_same_line(spark):
    a = line(FAMILY, [("Child Family Member #1", "Kit"), ("Cell Phone", "555-9"), ("Child Family Member #2", "Max")])
    b = line("2026 Junior Membership", [("Renewal", "x")])
    row = one(order_ops.extract_children(orders_df(spark, [order("1", [a, b])])))
    assert (row.child_1_name, row.child_1_dob, row.child_2_name, row.child_2_dob) == ("Kit", "555-9", "Max", "")


def test_photo_consent_three_ways(spark):
    asked_yes = line(FAMILY, [(config.PHOTO_LABEL, config.PHOTO_CONSENT)])
    asked_empty = line(FAMILY, [(config.PHOTO_LABEL, "")])
    not_asked = line(FAMILY, [("Home Phone", "1")])
    df = orders_df(spark, [order("1", [asked_yes]), order("2", [asked_empty]), order("3", [not_asked])])
    got = {r.order_no: r.child_photo_approved for r in order_ops.photo_consent(df).collect()}
    assert got == {"1": "Yes", "2": "No", "3": "Not Applicable"}


def test_suffix_only_shoreline_is_an_order_but_not_a_mooring(spark):
    df = orders_df(spark, [order("1", [line("2026 Shoreline")])])
    assert one(membership.orders_report(df, 2026)).mooring_location == ""
    assert membership.moorings_report(df, 2026).count() == 0


def test_separate_service_order_marks_mooring_serviced(spark):
    moor = order("1", [line("Water-Row A", [("Town Boat Permit #", "TB-1")])], email="kim@example.com")
    svc = order("2", [line(config.MOORING_SERVICE)], email="kim@example.com")
    other = order("3", [line(config.MOORING_SERVICE)], email="KIM@example.com")
    row = one(membership.moorings_report(orders_df(spark, [moor, svc, other]), 2026))
    assert (row.services, row.town_permit_no) == ("Yes", "TB-1")
    plain = one(membership.moorings_report(orders_df(spark, [moor]), 2026))
    assert plain.services == "No"


def test_two_moorings_last_line_wins(spark):
    a = line("Water-Row A", [("Boat Color", "Red")], variants=[("Letter", "A")])
    b = line("Water-Row B", [("Boat Color", "Blue")])
    row = one(order_ops.extract_mooring_form(orders_df(spark, [order("1", [a, b])])))
    assert (row.mooring_location, row.boat_color, row.mooring_color) == ("Water-Row B", "Blue", "A")


def test_year_window_is_half_open_full_year(spark):
    rows = [
        order("1", [line(FAMILY)], modified="2026-12-31T23:59:59.000Z"),
        order("2", [line(FAMILY)], modified="2027-01-01T00:00:00.000Z"),
        order("3", [line(FAMILY)], modified="2026-01-01T00:00:00.000Z"),
        order("4", [line(FAMILY)], modified="2026-12-31T20:00:00.000-05:00"),
    ]
    got = {r.order_no for r in membership.memberships_report(orders_df(spark, rows), 2026).collect()}
    assert got == {"1", "3", "4"}


def test_scan_orders_keeps_latest_version_by_instant_then_fetch_time(spark):
    early = dt.datetime(2026, 6, 1, tzinfo=UTC)
    late = dt.datetime(2026, 6, 2, tzinfo=UTC)
    rows = [
        order("1", [line(FAMILY)], modified="2026-05-01T10:00:00.000Z", oid="A", email="old@example.com"),
        order("1", [line(FAMILY)], modified="2026-05-01T06:00:00.000-05:00", oid="A", email="new@example.com"),
        order("2", [line(FAMILY)], modified="2026-05-01T10:00:00.000Z", oid="B", email="first@example.com", fetched=early),
        order("2", [line(FAMILY)], modified="2026-05-01T10:00:00.000Z", oid="B", email="second@example.com", fetched=late),
        order("2", [line(FAMILY)], modified="2026-05-01T10:00:00.000Z", oid="B", email="second@example.com", fetched=late),
    ]
    got = {r.id: r.customerEmail for r in scan_orders(orders_df(spark, rows)).collect()}
    assert got == {"A": "new@example.com", "B": "second@example.com"}


def test_pruned_scan_equals_full_scan_for_the_year(spark):
    rows = [
        order("1", [line(FAMILY)], modified="2025-03-01T00:00:00.000Z", oid="A"),
        order("1", [line(FAMILY)], modified="2026-03-01T00:00:00.000Z", oid="A"),
        order("2", [line(FAMILY)], modified="2026-02-01T00:00:00.000Z", oid="B"),
        order("2", [line(FAMILY)], modified="2027-01-02T00:00:00.000Z", oid="B"),
        order("3", [line(FAMILY)], modified="2025-12-31T23:00:00.000Z", oid="C"),
    ]
    df = orders_df(spark, rows)
    full = {r.order_no for r in membership.memberships_report(scan_orders(df), 2026).collect()}
    pruned = {r.order_no for r in membership.memberships_report(scan_orders(df, "2026-01-01"), 2026).collect()}
    assert full == pruned == {"1"}


def test_non_renewal_counts_any_purchase_and_is_case_sensitive(spark):
    rows = [
        order("1", [line("2025 Family Membership")], modified="2025-04-01T00:00:00.000Z", email="a@example.com"),
        order("2", [line("Club Burgee")], modified="2026-04-01T00:00:00.000Z", email="a@example.com"),
        order("3", [line("2025 Family Membership")], modified="2025-04-01T00:00:00.000Z", email="B@example.com"),
        order("4", [line("2026 Family Membership")], modified="2026-04-01T00:00:00.000Z", email="b@example.com"),
        order("5", [line("2025 Family Membership")], modified="2025-05-01T00:00:00.000Z", email=None),
        order("6", [line("2024 Family Membership")], modified="2024-05-01T00:00:00.000Z", email="B@example.com"),
    ]
    got = sorted(r.order_no for r in membership.non_renewed_members(orders_df(spark, rows), 2026, [2024, 2025]).collect())
    assert got == ["3", "5", "6"]


def test_class_name_replaces_non_word_runs_and_underscores(spark):
    df = spark.createDataFrame([("Café_Race - #1",), ("__a",), ("Ünï 2",)], "t string")
    got = [r.c for r in df.select(text.class_name("t").alias("c")).collect()]
    assert got == ["Café Race 1", "  a", "Ünï 2"]


def test_strip_space_removes_unicode_edges_only(spark):
    df = spark.createDataFrame([(" \t555 1\n",), (" x ",), (None,)], "p string")
    got = [r.s for r in df.select(text.strip_space("p").alias("s")).collect()]
    assert got == ["555 1", "x", None]


def test_dollar_text_prints_floats(spark):
    df = spark.createDataFrame([("50.00",), ("0.00",), ("12.50",), ("12345678.9",), ("abc",)], "p string")
    got = [r.t for r in df.select(text.dollar_text("p").alias("t")).collect()]
    assert got == ["$50.0", "$0.0", "$12.5", "$12345678.9", None]


def test_search_term_is_trimmed_case_insensitive_with_wildcards(spark):
    df = spark.createDataFrame([("Ann",), ("Bob",), ("a\\n",)], "member_name string")
    from bosun.operators.filters import search_names

    # `_` matches any one character, the backslash included.
    assert sorted(r.member_name for r in search_names(df, " A_N ").collect()) == ["Ann", "a\\n"]
    assert [r.member_name for r in search_names(df.where("member_name != 'a\\\\n'"), " A_N ").collect()] == ["Ann"]
    assert search_names(df, "").count() == 3
    assert [r.member_name for r in search_names(df, "a\\n").collect()] == ["a\\n"]


def test_iso_year_uses_own_offset(spark):
    from bosun.functions import dates

    df = spark.createDataFrame([("2023-12-31T23:30:00-0500",)], "d string")
    assert df.select(dates.iso_year("d").alias("y")).first().y == 2023


def test_flatten_order_lines_json_and_no_lines(spark):
    li = line(FAMILY, [("Primary Member Name", "Björn")], variants=None)
    df = orders_df(spark, [order("1", [li]), order("2", [])])
    rows = order_ops.flatten_order_lines(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.customizations == '[{"label": "Primary Member Name", "value": "Björn"}]'
    assert r.variant_options is None and r.id == r.line_item_id
    assert r.created_on == dt.datetime(2026, 5, 1, 10, 0)


def test_last_value_by_label_over_lines(spark):
    a = line(FAMILY, [("Home Phone", "1"), ("Home Phone", "2")])
    b = line(FAMILY, [("Home Phone", ""), ("Cell Phone", None)])
    from bosun.operators.entries import last_value_by_label

    got = {(r.label, r.value, r.occurrences) for r in last_value_by_label(orders_df(spark, [order("1", [a, b])])).collect()}
    assert got == {("Home Phone", "", 3), ("Cell Phone", None, 1)}


def test_unpivot_household_drops_blank_names(spark):
    df = spark.createDataFrame(
        [("1", "Pat Doe", "", "Kit", None, "", "", "")],
        "order_no string, primary_name string, secondary_name string, child_1_name string, child_2_name string, "
        "child_3_name string, child_4_name string, child_5_name string",
    )
    from bosun.operators.sets import unpivot_household

    got = sorted((r.role, r.slot, r.member_name) for r in unpivot_household(df).collect())
    assert got == [("Child Member", 1, "Kit"), ("Primary Member", 0, "Pat Doe")]


def test_any_line_flag(spark):
    df = orders_df(spark, [order("1", [line(config.MOORING_SERVICE)]), order("2", []), order("3", [line("mooring services")])])
    got = {r.order_id[-1]: r.mooring_services for r in order_ops.any_line_flag(df).collect()}
    assert got == {"1": "Yes", "2": "No", "3": "No"}


def test_parse_orders_adds_flags_without_changing_rows(spark):
    df = orders_df(spark, [order("1", [line(FAMILY)]), order("2", [line("Shoreline")])])
    parsed = order_ops.parse_orders(df, config.ORDER_REPORT_PRODUCTS, flags={"m": config.MEMBERSHIP_SUFFIXES})
    got = {r.order_no: r.m for r in parsed.select("order_no", F.col("m")).collect()}
    assert got == {"1": True, "2": False}


def test_form_json_round_trip_is_exact(spark):
    from bosun.jobs import orders as order_jobs
    from tables import data_dir

    for scale in ("odd", "sf0.01"):
        rt = order_jobs.form_json_round_trip(spark, data_dir(scale))
        lines = order_jobs.scan_orders(spark, data_dir(scale)).select(F.explode("lineItems").alias("li"))
        original = lines.select(
            F.col("li.id").alias("line_id"),
            F.coalesce(F.col("li.customizations"), F.array().cast("array<struct<label:string,value:string>>")).alias("form"),
        )
        joined = rt.join(original, "line_id")
        assert joined.count() == rt.count() == original.count()
        assert joined.where(~F.col("entries").eqNullSafe(F.col("form"))).count() == 0


def test_published_current_orders_give_the_same_report(spark, tmp_path):
    from bosun.jobs import common
    from bosun.sources.orders import publish_current_orders, read_current_orders
    from tables import data_dir

    landed = common.read_table(spark, data_dir("sf0.01"), "shop_orders")
    path = str(tmp_path / "current")
    publish_current_orders(landed, path)
    from_table = membership.memberships_report(read_current_orders(spark, path, [2026]), 2026)
    direct = membership.memberships_report(scan_orders(landed), 2026)
    assert sorted(map(tuple, from_table.collect())) == sorted(map(tuple, direct.collect()))
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(modified_year" in plan


def test_renewal_summary_counts_returning_and_renewing_members(spark):
    rows = [
        order("1", [line("2024 Family Membership")], modified="2024-03-01T00:00:00.000Z", email="a@example.com"),
        order("2", [line("2025 Family Membership")], modified="2025-03-01T00:00:00.000Z", email="a@example.com"),
        order("3", [line("2025 Family Membership")], modified="2025-04-01T00:00:00.000Z", email="a@example.com"),
        order("4", [line("2025 Junior Membership")], modified="2025-03-01T00:00:00.000Z", email="b@example.com"),
        order("5", [line("Club Burgee")], modified="2026-03-01T00:00:00.000Z", email="b@example.com"),
        order("6", [line("2026 Family Membership")], modified="2026-03-01T00:00:00.000Z", email="a@example.com"),
        order("7", [line("2026 Family Membership")], modified="2026-03-01T00:00:00.000Z", email=None),
    ]
    got = {(r.year, r.members, r.returning_members, r.renewed_next_year) for r in membership.renewal_summary(orders_df(spark, rows)).collect()}
    assert got == {(2024, 1, 0, 1), (2025, 2, 1, 1), (2026, 1, 1, 0)}


def test_epoch_dates_in_a_named_zone(spark):
    from bosun.plans import payments

    df = spark.createDataFrame([("t1", 0, 1704085200)], "id string, created long, available_on long")
    utc = payments.balance_dates(df).first()
    ny = payments.balance_dates(df, "America/New_York").first()
    assert (utc.paid_on, utc.available_text) == ("January 01 1970", "January 01 2024")
    assert (ny.paid_on, ny.available_text) == ("December 31 1969", "January 01 2024")
