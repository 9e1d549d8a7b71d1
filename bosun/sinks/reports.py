"""Publishing reports: year-partitioned Parquet tables and sorted text exports.

A yearly report is a `PartitionedTable`: replacing a year writes new files and
then moves the table's pointer, so readers never see half a report. Read it with
`bosun.sources.reports.scan_report`. Rosters and ledgers are Parquet
tables partitioned by year and destination.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun.sinks.tables import PartitionedTable


def partition_path(path: str, **keys: object) -> str:
    parts = "/".join(f"{k}={v}" for k, v in keys.items())
    return f"{path.rstrip('/')}/{parts}"


def overwrite_report(rows: DataFrame, path: str, year: int, year_column: str = "year") -> int:
    """Replace year `year` of the report at `path` with `rows`; return the rows now published.

    `rows` may carry `year_column`; only rows of that year are written, and
    the column is stored as the partition key. Writing the same rows twice
    gives the same table. A job that fails or is killed at any point leaves the
    published year as it was, also when the new one has no rows.
    """
    data = rows.where(F.col(year_column) == year).drop(year_column) if year_column in rows.columns else rows
    table = PartitionedTable(data.sparkSession, path, data.schema, year_column)
    table.replace(data.withColumn(year_column, F.lit(year)), [year])
    return table.read([year]).count()


def published_count(spark: SparkSession, path: str, year: int, year_column: str = "year") -> int:
    """Rows currently published for a year (0 when the year or the report does not exist)."""
    return PartitionedTable(spark, path, T.StructType([]), year_column).read([year]).count()


def publish_partitioned(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a whole report table partitioned by `keys`, replacing the partitions it contains."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def text_lines(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Report rows as CSV text lines, header first, then rows sorted by the key.

    Every value is quoted and nulls are written as empty text, so equal
    reports give equal bytes. Returns `(_order, _k..., value)` ready for a
    global sort; `export_csv` writes it.
    """
    cols = rows.columns

    def quote(c: Column) -> Column:
        return F.concat(F.lit('"'), F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), '"', '""'), F.lit('"'))

    header = F.concat_ws(",", *[quote(F.lit(c)) for c in cols])
    body = F.concat_ws(",", *[quote(F.col(c)) for c in cols])
    keys = [F.col(k).cast("string").alias(f"_k{i}") for i, k in enumerate(key_columns)]
    data = rows.select(F.lit(1).alias("_order"), *keys, body.alias("value"))
    head = rows.sparkSession.range(1).select(
        F.lit(0).alias("_order"), *[F.lit(None).cast("string").alias(f"_k{i}") for i in range(len(key_columns))], header.alias("value")
    )
    return head.unionByName(data)


def export_csv(rows: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Write a report as sorted CSV text with a header row.

    The sort is global (range partitioned), so the part files read in name
    order give the header and then every row in key order. The export is
    reproducible byte for byte: equal rows always give the same text.
    """
    lines = text_lines(rows, key_columns)
    order = ["_order", *[f"_k{i}" for i in range(len(key_columns))], "value"]
    lines.orderBy(*order).select("value").write.mode("overwrite").text(path)


def append_report_rows(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append one batch's rows below `path`, partitioned by `partition_by` and the batch id.

    Partitions are replaced dynamically, so writing the same batch again
    (a retried or replayed micro-batch) replaces exactly its own partitions
    and never adds rows twice. Destinations are created on first write.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def wide_column_names(pairs: Sequence[tuple[str | None, int]], taken: Sequence[str] = ()) -> list[str]:
    """Column names for (question, occurrence) pairs: the question, `question (k)` when asked again.

    Names that would still clash with each other or with the columns `taken` (a question literally called `Boat (2)`
    next to a repeated `Boat`, `Boat name` next to `Boat Name`) get a further ` [n]` so no answer is lost. Upper
    and lower case don't make a difference to Spark.
    """
    names: list[str] = []
    used = {name.lower() for name in taken}
    for question, occurrence in pairs:
        base = question if question is not None else ""
        name = base if occurrence == 1 else f"{base} ({occurrence})"
        candidate, n = name, 2
        while candidate.lower() in used:
            candidate, n = f"{name} [{n}]", n + 1
        used.add(candidate.lower())
        names.append(candidate)
    return names


def read_wide_rosters(spark: SparkSession, path: str, written: Sequence[tuple]) -> DataFrame:
    """All wide rosters below `path` as one table, with a column for every question that any of them asks.

    `written` is what `write_wide_rosters` returned; without rosters there are no rows and only the keys as columns.
    Questions that differ in upper and lower case only share a column, unless one roster asks both.
    """
    rosters = [
        spark.read.parquet(partition_path(path, year=year, class_name=name)).select(
            F.lit(year).cast("int").alias("year"), F.lit(name).cast("string").alias("class_name"), "*"
        )
        for year, name in sorted(written, key=str)
    ]
    if not rosters:
        return spark.createDataFrame([], "year int, class_name string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rosters)


def write_wide_rosters(rosters: DataFrame, path: str, keys: Sequence[str] = ("year", "class_name")) -> list[tuple]:
    """Write one wide table per roster: one column per question, in the order first asked.

    `rosters` has the booking columns and `answers` (question, occurrence,
    answer) in the order asked. Only the list of rosters and one roster's
    question names are ever brought to the driver. Returns the
    (year, class_name) rosters written.
    """
    fixed = [c for c in rosters.columns if c not in ("answers", *keys)]
    written = []
    # Each roster is read once per write; keep the rows at hand instead of recomputing them per roster.
    rosters = rosters.persist(StorageLevel.MEMORY_AND_DISK)
    for row in rosters.select(*keys).distinct().collect():
        where = F.lit(True)
        for k in keys:
            where = where & (F.col(k) == F.lit(row[k]))
        one = rosters.where(where)
        asked = (
            one.select(F.posexplode("answers").alias("pos", "a"))
            .groupBy(F.col("a.question").alias("question"), F.col("a.occurrence").alias("occurrence"))
            .agg(F.min("pos").alias("first"))
            .orderBy("first", "question", "occurrence")
            .collect()
        )
        pairs = [(r.question, r.occurrence) for r in asked]
        columns = []
        for (question, occurrence), name in zip(pairs, wide_column_names(pairs, [*fixed, *keys])):
            match = F.filter(
                "answers",
                lambda a: a.getField("question").eqNullSafe(F.lit(question)) & (a.getField("occurrence") == F.lit(occurrence)),
            )
            columns.append(F.get(match, 0).getField("answer").alias(name))
        one.select(*fixed, *columns).write.mode("overwrite").parquet(partition_path(path, **{k: row[k] for k in keys}))
        written.append(tuple(row[k] for k in keys))
    rosters.unpersist()
    return written
