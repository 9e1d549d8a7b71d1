"""Order sources: the landed order feed and the stored line table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun import schemas
from bosun.functions import dates, forms


def _two_days_before(iso_date: str) -> str:
    day = dt.date.fromisoformat(iso_date[:10]) - dt.timedelta(days=2)
    return day.isoformat()


def scan_orders(landed: DataFrame, modified_since: str | None = None) -> DataFrame:
    """The current order feed: each order once, in its latest landed version.

    `landed` has one row per order per landing (`shop_orders`). The version
    kept per `id` has the greatest `modifiedOn` as an instant, ties broken
    by the latest `fetchedAt`; exact repeats collapse. `fetchedAt` is
    dropped; lines and form entries keep their order.

    `modified_since` (ISO date) prunes landings before the scan when the
    caller only needs orders whose latest version is modified on or after
    that wall-clock date. Landings more than two days older (the widest
    gap two UTC offsets can make) can never decide which version is the
    latest of such an order, so the pruned result is exact for those
    orders. The bound compares the ISO text itself, so Parquet statistics
    can skip whole row groups.
    """
    df = landed
    if modified_since:
        df = df.where(F.col("modifiedOn") >= F.lit(_two_days_before(modified_since)))
    latest_first = Window.partitionBy("id").orderBy(
        dates.iso_instant("modifiedOn").desc_nulls_last(),
        F.col("fetchedAt").desc_nulls_last(),
    )
    return (
        df.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank", "fetchedAt")
    )


def scan_order_tables(lines: DataFrame) -> DataFrame:
    """The stored line table with its JSON form and variants read back as arrays.

    JSON `null`, SQL null and `[]` all give an empty array; entry order is kept.
    """
    return lines.select(
        "id",
        "order_number",
        "created_on",
        "product_name",
        forms.form_from_json("customizations").alias("form"),
        forms.form_from_json("variant_options", schemas.VARIANTS).alias("variants"),
    )


def publish_current_orders(landed: DataFrame, path: str) -> None:
    """Write the latest version of every order once, partitioned by its modified year.

    Reports of one year then read `read_current_orders(..., years=[Y])`:
    partition pruning replaces the per-report latest-version shuffle with a
    scan of that year's folder. Rewriting the table replaces it whole.
    """
    current = scan_orders(landed).withColumn("modified_year", dates.iso_year("modifiedOn"))
    current.write.mode("overwrite").partitionBy("modified_year").parquet(path)


def read_current_orders(spark, path: str, years=None) -> DataFrame:
    """Read the published latest order versions, optionally only some modified years."""
    schema = T.StructType(list(schemas.ORDER_DOCUMENT.fields) + [T.StructField("modified_year", T.IntegerType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if years is not None:
        df = df.where(F.col("modified_year").isin(*list(years)))
    return df.drop("modified_year")
