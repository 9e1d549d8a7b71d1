"""Publishing jobs: yearly refresh, report overwrite and read-back, text export.

These jobs write tables, so they need a folder: each run takes a new one
below the session's shared checkpoint folder (`spark.checkpoint.dir`) and
returns what it published, read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun.jobs import common
from bosun.plans import membership, refresh
from bosun.session import scratch_path
from bosun.sinks import reports as sink
from bosun.sinks.tables import PartitionedTable
from bosun.sources.orders import scan_orders
from bosun.sources.reports import scan_report as read_published
from bosun.sources.tables import read_table

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def hourly_report_refresh(spark: SparkSession, root: str, year: int = common.ORDER_YEAR, reports: str | None = None) -> DataFrame:
    """Rebuild the five yearly reports of `year` and publish them below `reports`; one status row each.

    Runs with the same folder replace the year in the same published tables. Without one, a new folder is used.
    """
    statuses = refresh.refresh_year(
        lambda: common.orders(spark, root, f"{year:04d}-01-01"),
        lambda: common.commerce(spark, root),
        lambda: common.balance(spark, root),
        year,
        reports or scratch_path(spark, "reports"),
    )
    return spark.createDataFrame([(s.report, s.year, s.row_count, s.ok) for s in statuses], REFRESH_SCHEMA)


def _memberships_by_year(spark: SparkSession, root: str) -> DataFrame:
    return membership.memberships_report_all_years(common.orders(spark, root))


def scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the membership report for every year, then read one year back."""
    rows = _memberships_by_year(spark, root)
    path = scratch_path(spark, "memberships")
    PartitionedTable(spark, path, rows.drop("year").schema).replace(rows)
    back = read_published(spark, path, rows.schema, year=common.ORDER_YEAR)
    return back.select("order_no", "primary_email", "secondary_email", "year")


def overwrite_report(spark: SparkSession, root: str, year: int = common.ORDER_YEAR - 1, known: str | None = None) -> DataFrame:
    """Publish two years of the membership report as the feed stood at `known`, then replace `year` with all that has landed since.

    `known` is an ISO instant, by default 15 December of the year (UTC). The earlier year keeps the rows first published. The
    published table is also exported as sorted text.
    """
    landings = read_table(spark, root, "shop_orders")
    early = scan_orders(landings.where(F.col("fetchedAt") < F.to_timestamp(F.lit(known or f"{year:04d}-12-15T00:00:00Z"))))
    path = scratch_path(spark, "memberships")

    def report(orders: DataFrame, y: int) -> DataFrame:
        return membership.memberships_report(orders, y).withColumn("year", F.lit(y))

    for y in (year - 1, year):
        sink.overwrite_report(report(early, y), path, y)
    latest = report(scan_orders(landings), year)
    sink.overwrite_report(latest, path, year)
    back = read_published(spark, path, latest.schema)
    sink.export_csv(back, f"{path}-export", ["year", "order_no"])
    return back.select("order_no", "primary_email", "year")


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Sorted CSV export of the report year's membership report, read back line by line."""
    y = common.ORDER_YEAR
    report = membership.memberships_report(common.orders(spark, root, f"{y:04d}-01-01"), y)
    path = scratch_path(spark, "memberships-export")
    sink.export_csv(report, path, ["order_no"])
    part = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    return spark.read.text(path).select(part.alias("part"), F.col("value").alias("line"))


__all__ = ["hourly_report_refresh", "overwrite_report", "report_export", "scan_report"]
