"""Reading published reports back as input to later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bosun.sinks.tables import PartitionedTable


def scan_report(spark: SparkSession, path: str, schema: T.StructType, year: int | None = None, year_column: str = "year") -> DataFrame:
    """Read a published report, optionally one year; a missing table or year gives no rows.

    `schema` is the published schema including the partition column, so
    reading never infers types and an unpublished report still has columns.
    """
    columns = T.StructType([f for f in schema.fields if f.name != year_column])
    return PartitionedTable(spark, path, columns, year_column).read(None if year is None else [year]).select(*schema.names)
