"""Jobs over the stored line table: directories, roster and line filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun import schemas
from bosun.jobs import common
from bosun.operators import entries, filters
from bosun.plans import directory, line_refresh
from bosun.session import scratch_path
from bosun.sinks.tables import KeyedTable

PHONE_LABELS = ("Home Phone", "Cell Phone", "Emergency Contact Phone")


def member_directory_search(spark: SparkSession, root: str) -> DataFrame:
    """People of the line year's membership lines (directory, empty search term)."""
    return directory.member_directory_search(common.lines(spark, root), common.LINE_YEAR, "")


def search_names(spark: SparkSession, root: str) -> DataFrame:
    """Directory people of the line year whose name matches the configured search term."""
    return directory.search_directory(common.lines(spark, root), common.LINE_YEAR, common.SEARCH_TERM)


def mooring_roster(spark: SparkSession, root: str) -> DataFrame:
    """Mooring lines of the line year with boat details, row letter and service flag."""
    return directory.mooring_roster(common.lines(spark, root), common.LINE_YEAR)


def flag_sibling_line(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with whether its order bought mooring services."""
    lines = common.lines(spark, root)
    return directory.flag_sibling_line(lines.select("id", "order_number"), lines)


def mooring_row(spark: SparkSession, root: str) -> DataFrame:
    """Row letter of every stored mooring line."""
    return directory.mooring_rows(common.lines(spark, root))


def lateral_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Home phone, cell phone and address answers of every stored line."""
    return directory.lateral_phone_attributes(common.lines(spark, root))


def clean_phone_answers(spark: SparkSession, root: str) -> DataFrame:
    """Phone answers of the stored forms with surrounding white space removed."""
    return entries.clean_phone_answers(common.lines(spark, root), PHONE_LABELS)


def filter_calendar_year(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines created in the line year."""
    rows = filters.filter_calendar_year(common.lines(spark, root), common.LINE_YEAR)
    return rows.select("id", "order_number", "created_on")


def filter_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines whose product is a membership in any spelling case."""
    rows = filters.filter_product_lines(common.lines(spark, root), "ilike", ["%Membership%"])
    return rows.select("id", "product_name")


def filter_non_blank(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines with a non-empty second address line."""
    rows = filters.filter_non_blank(common.lines(spark, root), "billing_address2")
    return rows.select("id", "billing_address2")


def member_directory_nested(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated people of membership-like lines of orders created in the line year."""
    return directory.member_directory_nested(common.orders(spark, root), common.LINE_YEAR, "")


def distinct_directory_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct nested-directory rows with how many raw rows each stands for."""
    return directory.distinct_directory_rows(common.orders(spark, root), common.LINE_YEAR, "")



def refresh_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bring a table of the stored lines up to date with the order feed, and return it with what was done to each order."""
    path = scratch_path(spark, "order-lines")
    table = KeyedTable(spark, path, schemas.ORDER_LINES, "order_number", buckets=16)
    table.create(common.lines(spark, root))
    done = line_refresh.refresh_order_lines(table, common.orders(spark, root), f"{path}-skipped")
    lines = table.read().join(done, "order_number", "left").withColumn("change", F.coalesce("change", F.lit("kept")))
    return lines.select("id", "order_number", "modified_on", "fulfillment_status", "product_name", "quantity", "unit_price_paid", "grand_total", "change")
