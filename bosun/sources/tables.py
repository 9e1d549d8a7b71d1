"""Typed scans of the landed tables.

Each table is one Parquet dataset below a root folder
(`<root>/<name>.parquet`). It is always read with its declared schema, so
column pruning and filter pushdown reach the Parquet reader and a changed
file can never silently change a report's types.

Feeds landed straight from the shop's API are JSON pages (an item array
and a pagination block); `read_pages` turns a folder of them into one row
per item with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun import schemas
from bosun.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def page_schema(item_schema: T.StructType, items_field: str) -> T.StructType:
    """Schema of one landed API page: an item array plus the pagination block."""
    pagination = T.StructType([T.StructField("hasNextPage", T.BooleanType()), T.StructField("nextPageUrl", T.StringType())])
    return T.StructType([T.StructField(items_field, T.ArrayType(item_schema)), T.StructField("pagination", pagination)])


def read_pages(
    spark: SparkSession, path: str, item_schema: T.StructType, items_field: str, one_page_per_file: bool = True
) -> DataFrame:
    """Items of every landed JSON page below `path`, one row per item, typed by `item_schema`.

    Pages are read with an explicit schema (never inferred) and their item
    arrays are inlined; duplicates are kept as landed. A page file is one
    JSON document (`one_page_per_file`) or one page per line.
    """
    reader = spark.read.schema(page_schema(item_schema, items_field)).option("multiLine", str(one_page_per_file).lower())
    return reader.json(path).select(F.inline(F.col(items_field)))


def read_order_pages(spark: SparkSession, path: str, one_page_per_file: bool = True) -> DataFrame:
    """Order documents from landed order-feed pages (`result` arrays)."""
    return read_pages(spark, path, schemas.ORDER_DOCUMENT, "result", one_page_per_file)


def read_transaction_pages(spark: SparkSession, path: str, one_page_per_file: bool = True) -> DataFrame:
    """Shop payment documents from landed transaction-feed pages (`documents` arrays)."""
    return read_pages(spark, path, schemas.COMMERCE_TRANSACTIONS, "documents", one_page_per_file)


def read_balance_history(spark: SparkSession, path: str) -> DataFrame:
    """The processor's balance history landed as JSON records (one per line)."""
    return spark.read.schema(schemas.BALANCE_TRANSACTIONS).json(path)
