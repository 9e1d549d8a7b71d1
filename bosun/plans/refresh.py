"""The hourly refresh: rebuild and publish one year of the five yearly reports.

The three order reports share one parse of the year's orders (persisted
once, read three times); the two payment reports read their own feeds.
Each report is built and written on its own (concurrently): a failure is
recorded in its status row and the other reports still publish.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import config
from bosun.operators import filters
from bosun.operators import orders as order_ops
from bosun.plans import membership, payments
from bosun.sinks import reports as sink

log = logging.getLogger(__name__)

Feed = DataFrame | Callable[[], DataFrame]


def opened(feed: Feed) -> DataFrame:
    return feed() if callable(feed) else feed


REPORTS = ("orders", "memberships", "moorings", "commerce_transactions", "balance_transactions")


@dataclass
class RefreshStatus:
    report: str
    year: int
    row_count: int
    ok: bool


def parsed_year(orders: DataFrame, year: int) -> DataFrame:
    """One parse of the year's orders for all three order reports, with a flag per report."""
    products = tuple(dict.fromkeys(config.ORDER_REPORT_PRODUCTS + config.MOORING_REPORT_PRODUCTS + config.MEMBERSHIP_SUFFIXES))
    return order_ops.parse_orders(
        filters.filter_modified_year(orders, year),
        products,
        flags={
            "_for_orders": config.ORDER_REPORT_PRODUCTS,
            "_for_memberships": config.MEMBERSHIP_SUFFIXES,
            "_for_moorings": config.MOORING_REPORT_PRODUCTS,
        },
    )


def report_builders(
    parsed: Callable[[], DataFrame], commerce: Feed, balance: Feed, year: int, zone: str = "UTC"
) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of the five reports of a year, keyed by report name; each opens only the feed it needs."""

    def moorings() -> DataFrame:
        rows = parsed().where("_for_moorings")
        flagged = membership.backfill_services(filters.filter_non_blank(rows, "mooring_location"), membership.service_only_customers(rows))
        return flagged.select(
            "order_no",
            F.col("primary_name").alias("name"),
            F.col("primary_email").alias("email"),
            F.col("home_phone").alias("phone"),
            F.col("mooring_location").alias("row"),
            F.col("mooring_color").alias("color_position"),
            "boat_type",
            "boat_color",
            "town_permit_no",
            "services",
        )

    return {
        "orders": lambda: parsed().where("_for_orders").select(*membership.ORDERS_REPORT_COLUMNS),
        "memberships": lambda: parsed().where("_for_memberships").select(*membership.MEMBERSHIPS_REPORT_COLUMNS),
        "moorings": moorings,
        "commerce_transactions": lambda: payments.commerce_transactions_report(opened(commerce), year),
        "balance_transactions": lambda: payments.balance_transactions_report(opened(balance), year, zone),
    }


def refresh_year(
    orders: Feed, commerce: Feed, balance: Feed, year: int, out_root: str, zone: str = "UTC"
) -> list[RefreshStatus]:
    """Replace year `year` of each published report below `out_root`; one status per report.

    The five reports are submitted as concurrent Spark jobs (each from its
    own thread), so small reports do not wait behind large ones and the
    cluster stays busy; a failure of one is recorded and does not stop the
    others. Feeds may be functions that open them: a feed that is missing
    then stops only the reports that read it.
    """
    spark = SparkSession.active()
    lock, shared = Lock(), []

    def parsed() -> DataFrame:
        with lock:
            if not shared:
                shared.append(parsed_year(opened(orders), year).persist(StorageLevel.MEMORY_AND_DISK))
        return shared[0]

    def publish(name: str, build: Callable[[], DataFrame]) -> RefreshStatus:
        path = f"{out_root.rstrip('/')}/{name}"
        try:
            return RefreshStatus(name, year, sink.overwrite_report(build(), path, year), True)
        except Exception:
            log.exception("report %s for %s failed; other reports continue", name, year)
            return RefreshStatus(name, year, sink.published_count(spark, path, year), False)

    try:
        builders = report_builders(parsed, commerce, balance, year, zone)
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            futures = [pool.submit(publish, name, build) for name, build in builders.items()]
            return [f.result() for f in futures]
    finally:
        for df in shared:
            df.unpersist()
