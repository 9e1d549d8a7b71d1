"""Refreshing the stored line table from the order feed. All orders are made up for the tests."""

from __future__ import annotations

import pytest

from bosun import schemas
from bosun.operators.orders import flatten_order_lines
from bosun.plans.line_refresh import refresh_order_lines
from bosun.sinks import tables
from bosun.sinks.tables import KeyedTable
from builders import line, order, orders_df

OLD, NEW = "2026-05-01T10:00:00.000Z", "2026-06-01T10:00:00.000Z"


def cap(i: str, **kw) -> dict:
    return line("Cap", id=i, **kw)


@pytest.fixture
def table(spark, tmp_path):
    found = KeyedTable(spark, str(tmp_path / "lines"), schemas.ORDER_LINES, "order_number", buckets=8)
    stored = [order("1", [cap("a1"), cap("a2")], OLD), order("2", [cap("b1")], OLD), order("3", [cap("c1")], NEW), order("gone", [cap("g1")], OLD), order("9", [cap("x1")], OLD)]
    found.create(flatten_order_lines(orders_df(spark, stored)))
    return found


def held(table) -> dict:
    return {r.id: (r.order_number, r.modified_on.month) for r in table.read().collect()}


FEED = [
    order("1", [cap("a2"), cap("a3")], NEW),  # edited: a1 is no longer on the order
    order("2", [cap("b1"), cap("b2")], OLD),  # not newer than what is stored
    order("3", [], OLD),
    order("4", [cap("d1")], OLD),
    order("5", [cap("e1"), cap("e1")], OLD),
    order("6", [cap("c1")], OLD),  # the id of another order's stored line
    order("7", [cap("f1")], OLD),
    order("8", [cap("f1")], OLD),  # the same id in two orders of the feed
    order("9", [cap("x1", sku="S" * 21)], NEW),
    order("10", [cap("h1", price="123456789.00")], OLD),
]


def test_edited_orders_are_replaced_and_missing_ones_added(spark, table, tmp_path):
    orders = orders_df(spark, FEED).drop("fetchedAt")
    done = refresh_order_lines(table, orders, str(tmp_path / "skipped"))
    assert {r.order_number: r.change for r in done.collect()} == {"1": "replaced", "4": "added"}
    want = {"a2": ("1", 6), "a3": ("1", 6), "b1": ("2", 5), "c1": ("3", 6), "d1": ("4", 5), "g1": ("gone", 5), "x1": ("9", 5)}
    assert held(table) == want
    skipped = {r.order_number: r.reason for r in spark.read.parquet(str(tmp_path / "skipped")).collect()}
    assert skipped == {"5": "duplicate_id", "6": "duplicate_id", "7": "duplicate_id", "8": "duplicate_id", "9": "too_long", "10": "overflow"}

    folders = table.table.partitions()
    assert refresh_order_lines(table, orders, str(tmp_path / "again")).count() == 0
    assert held(table) == want and table.table.partitions() == folders


def test_a_failed_write_leaves_the_old_lines(spark, table, tmp_path, monkeypatch):
    before = held(table)

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "replace_text", killed)
    with pytest.raises(KeyboardInterrupt):
        refresh_order_lines(table, orders_df(spark, FEED).drop("fetchedAt"), str(tmp_path / "skipped"))
    assert held(table) == before
