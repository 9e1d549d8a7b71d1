"""Tables whose partitions are replaced whole, with a pointer that moves last.

    <path>/run=<id>/<column>=<value>/   the files of one write, never changed
    <path>/CURRENT                      which of these folders make up the table

A write adds its folders and then swaps the pointer in one rename, so a job that is killed at any moment leaves the table as it was,
also where new rows replace old ones by none. Readers see one state of the whole table. A table has one writer at a time. Folders that
the pointer no longer names stay until they are cleaned up, so that readers can finish.

`KeyedTable` deals its rows into partitions by a hash of their key. Looking up or changing a few keys then reads and
writes the buckets of these keys only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun.operators.joins import broadcast_if_small

POINTER = "CURRENT"


@dataclass(frozen=True)
class PartitionedTable:
    """A table at `path` with one partition for each value of the integer `column`; `schema` has the other columns."""

    spark: SparkSession
    path: str
    schema: T.StructType
    column: str = "year"

    def partitions(self) -> dict[int, str | None]:
        """The folder of each published partition, None for one without rows."""
        text = read_text(self.spark, f"{self.path}/{POINTER}")
        return {int(k): v for k, v in json.loads(text).items()} if text else {}

    def read(self, values: Iterable[int] | None = None) -> DataFrame:
        """The rows of some partitions, or all. No other partition is listed or opened."""
        wanted = None if values is None else set(values)
        folders = [f"{self.path}/{v}" for k, v in self.partitions().items() if v and (wanted is None or k in wanted)]
        full = T.StructType([*self.schema.fields, T.StructField(self.column, T.IntegerType())])
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*folders).select(*full.names)

    def replace(self, rows: DataFrame, values: Iterable[int] | None = None) -> None:
        """Replace the partitions `values`, or the whole table, by `rows`, which carry `column`; a partition without rows is empty then."""
        run, names = f"run={uuid.uuid4().hex}", [*self.schema.names, self.column]
        rows.select(*names).write.partitionBy(self.column).parquet(f"{self.path}/{run}")
        written = {int(name.partition("=")[2]): f"{run}/{name}" for name in folders_in(self.spark, f"{self.path}/{run}")}
        if values is None:
            parts = written
        elif extra := written.keys() - set(values):
            raise ValueError(f"rows of other partitions than those to replace: {sorted(extra)}")
        else:
            parts = self.partitions() | dict.fromkeys(values) | written
        replace_text(self.spark, f"{self.path}/{POINTER}", json.dumps(parts))


@dataclass(frozen=True)
class KeyedTable:
    """Rows in partitions by a hash of the column `key`. The first write sets their number to `buckets`; it stays from then on."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int = 256

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, self.schema, "bucket")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.table.partitions()) or self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys: at most `buckets` numbers, however many keys there are."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(buckets).drop("bucket")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The stored rows of the given keys, from their buckets only."""
        return self.read(self.buckets_of(keys)).join(broadcast_if_small(keys.select(self.key).distinct()), self.key, "left_semi")

    def create(self, rows: DataFrame) -> None:
        """Fill the whole table with `rows`."""
        self._replace(rows, range(len(self.table.partitions()) or self.buckets))

    def change(self, keys: DataFrame, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Replace what the buckets of `keys` hold by `changed(held)`; all other buckets keep their files.

        `changed` gets all rows of these buckets, those of other keys included, and must not move rows to other buckets.
        """
        buckets = self.buckets_of(keys) if self.table.partitions() else range(self.buckets)
        self._replace(changed(self.read(buckets)), buckets)

    def _replace(self, rows: DataFrame, buckets: Iterable[int]) -> None:
        dealt = rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")  # a file for each bucket, more for a large one
        self.table.replace(dealt, buckets)


def _file(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the `column=value` folders directly below a folder."""
    _, folder, system = _file(spark, path)
    return [s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file on any Hadoop file system, or None if there is none."""
    jvm, file, system = _file(spark, path)
    if not system.exists(file):
        return None
    stream = system.open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file beside `path` and rename it over it, so that readers find the old text or the new one."""
    new = f"{path}.{uuid.uuid4().hex}"
    jvm, file, system = _file(spark, new)
    stream = system.create(file)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(file.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(file, jvm.org.apache.hadoop.fs.Path(path), overwrite)
