"""Shared inputs of the jobs: typed scans of the landed tables below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.sources import orders as order_sources
from bosun.sources import payments as payment_sources
from bosun.sources.tables import read_table

# Report years of the jobs. Orders span 2023-2026, so 2026 is the last full
# year of the order feed; the stored line table covers 2024-03 to 2026-08,
# so 2025 is its last full year.
ORDER_YEAR = 2026
LINE_YEAR = 2025
EARLIER_YEARS = (2024, 2025)
HISTORY_YEARS = (2023, 2024, 2025)
# Search term of the name-search job (any case; % and _ are wildcards).
SEARCH_TERM = " an "
# Modification window of the window-filter job (wall-clock, half open).
WINDOW = ("2025-07-01", "2026-07-01")


def orders(spark: SparkSession, root: str, modified_since: str | None = None) -> DataFrame:
    """Latest version of every landed order (see `scan_orders`)."""
    return order_sources.scan_orders(read_table(spark, root, "shop_orders"), modified_since)


def landings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landing of the order feed (no version pick)."""
    return read_table(spark, root, "shop_orders").drop("fetchedAt").distinct()


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored 38-column line table."""
    return read_table(spark, root, "order_lines")


def commerce(spark: SparkSession, root: str) -> DataFrame:
    """Shop payment documents, each once."""
    return payment_sources.scan_commerce_transactions(read_table(spark, root, "commerce_transactions"))


def balance(spark: SparkSession, root: str) -> DataFrame:
    """The processor's balance history."""
    return payment_sources.scan_balance_transactions(read_table(spark, root, "balance_transactions"))


def booking_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw booking notifications as landed."""
    return read_table(spark, root, "booking_webhooks")


def order_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw order deliveries as landed."""
    return read_table(spark, root, "order_webhooks")


def appointments(spark: SparkSession, root: str) -> DataFrame:
    """Appointment versions, one per (id, valid_from): repeats of a version are identical rows."""
    return read_table(spark, root, "appointments").distinct()
