"""Physical-plan checks: the jobs stay in the JVM, prune their scans and shuffle only where needed."""

from __future__ import annotations

import pytest

from bosun.jobs import bookings, lines, orders, payments
from tables import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    orders.orders_report,
    orders.memberships_report,
    orders.moorings_report,
    orders.non_renewed_members,
    lines.member_directory_search,
    lines.member_directory_nested,
    lines.mooring_roster,
    payments.commerce_transactions_report,
    payments.balance_transactions_report,
    bookings.reservations_report,
    bookings.class_ledger,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_member_directory_reads_lines_without_any_shuffle(spark):
    df = lines.member_directory_search(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(created_on), GreaterThanOrEqual(created_on" in text


def test_order_report_shuffles_once_and_limits_before_the_shuffle(spark):
    text = plan_text(orders.memberships_report(spark, data_dir("sf0.01")))
    assert text.count("Exchange") == 1
    assert text.count("WindowGroupLimit") == 2
    assert "GreaterThanOrEqual(modifiedOn," in text


def test_balance_report_pushes_the_year_to_the_scan(spark):
    text = plan_text(payments.balance_transactions_report(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(created," in text and "LessThan(created," in text
    assert "Exchange" not in text


def test_scans_read_only_used_columns(spark):
    df = lines.filter_calendar_year(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,order_number:string,created_on:timestamp_ntz>" in text


def test_stored_id_check_broadcasts_the_batch_not_the_table(spark):
    from bosun.jobs import common
    from bosun.operators import ingest as ops
    from bosun.sources import webhooks

    root = data_dir("sf0.01")
    decoded = webhooks.decode_order_webhooks(webhooks.distinct_deliveries(common.order_webhooks(spark, root)))
    batch = ops.deliveries(decoded).drop("_lines").checkpoint()
    text = plan_text(ops.stored_conflicts(batch, common.lines(spark, root)))
    assert "BroadcastHashJoin" in text and "BuildRight" in text


def test_asof_lookup_sorts_once_per_key_and_salt_without_pairing(spark):
    text = plan_text(bookings.enrich_events(spark, data_dir("sf0.01")))
    assert "Window [last(" in text
    assert "_asof_salt" in text and "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
