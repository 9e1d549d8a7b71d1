"""Lines that many documents share, found by levelled sorted runs of line hashes.

Documents come in batches. A batch counts, for each line, how many of its documents hold it, leaves out the lines that a run
already shows to be common (an anti-join), and writes the rest as a sorted run. Full levels are merged into one run of the next
level, so that a line is rewritten a few times only, however many batches follow. Runs are bucketed by hash: batches and merges
read them bucket by bucket, without a shuffle.

Lines are compared by the 64-bit hash of their key: the line without ASCII white space at its ends and with A-Z in lower case.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.llm.store import stored
from bosun.session import scratch_path

WHITE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int = 1) -> Column:
    """A hash for each line's key; null where the key has fewer than `min_chars` characters."""

    def lowered(line: Column) -> Column:
        plain = F.octet_length(line) == F.char_length(line)  # lower() would change letters beyond A-Z too
        return F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))

    stripped = F.transform(lines_of(text), lambda line: F.btrim(line, F.lit(WHITE)))
    return F.transform(stripped, lambda line: F.when(F.char_length(line) >= min_chars, F.xxhash64(lowered(line))))


class LineRuns:
    """How many documents hold each line, in levels of sorted runs (key, docs).

    A line is common once `enough` documents hold it. A level is one table that up to `fanout` runs are added to; a full level is
    merged into a run of the next. Merged levels leave the catalog, but their files stay until the folder that holds them is cleared.
    """

    def __init__(self, spark: SparkSession, enough: int, fanout: int = 4):
        self.spark, self.enough, self.fanout = spark, enough, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[Level] = []

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row per document, `keys` with the hashes of its lines."""
        counts = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("docs"))
        for level in self.levels:
            if level.runs:
                counts = counts.join(self.spark.table(level.table).where(F.col("docs") >= self.enough), "key", "left_anti")
        self._write(counts, 0)

    def common(self) -> DataFrame:
        """Keys of the lines that enough documents hold."""
        runs = self.spark.read.schema("key long, docs long").parquet(*(level.path for level in self.levels if level.runs))
        return summed(runs).where(F.col("docs") >= self.enough).select("key")

    def _write(self, counts: DataFrame, number: int) -> None:
        if number == len(self.levels):
            self.levels.append(self._new_level())
        level = self.levels[number]
        counts.write.mode("append").bucketBy(self.buckets, "key").sortBy("key").option("path", level.path).saveAsTable(level.table)
        level.runs += 1
        if level.runs == self.fanout:
            self._write(summed(self.spark.table(level.table)), number + 1)
            self.spark.sql(f"DROP TABLE {level.table}")
            self.levels[number] = self._new_level()

    def _new_level(self) -> Level:
        return Level(f"line_runs_{uuid.uuid4().hex}", scratch_path(self.spark, "line-runs"))


@dataclass
class Level:
    table: str
    path: str
    runs: int = 0


def summed(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(F.sum("docs").alias("docs"))


def without_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, fanout: int = 4) -> DataFrame:
    """`docs` without the lines that at least `min_docs` of them hold, all copies gone in every document.

    All columns stay; `text` is what is left (never null), `n_lines` counts the lines before and `n_dropped` those taken out
    (columns of these names are replaced). A null or empty text is one empty line. Lines whose key is shorter than `min_chars`
    always stay. Each row is a document of its own, also if its id is null or repeated.
    """
    spark = docs.sparkSession
    doc_id, text_hash = F.col("row.doc_id"), F.xxhash64("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    keyed = rows.select(doc_id.alias("doc_id"), text_hash.alias("text_hash"), line_keys(F.col("row.text"), min_chars).alias("keys"))
    keyed = keyed.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches)).cast("int"))
    path = scratch_path(spark, "line-keys")
    keyed.write.partitionBy("batch").parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)

    runs = LineRuns(spark, min_docs, fanout)
    for batch in range(batches):
        runs.add(keyed.where(F.col("batch") == batch))
    common = stored(runs.common(), "common-lines")

    # Rows equal in id and text lose the same lines, so the two together name a row well enough.
    held = keyed.select("doc_id", "text_hash", F.posexplode("keys").alias("place", "key")).join(common, "key", "left_semi")
    gone = stored(held.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("gone")), "lines-to-drop")
    gone = gone.hint("merge")  # it grows with the documents, so it is never sent to all tasks
    joined = rows.join(gone, doc_id.eqNullSafe(gone["doc_id"]) & (text_hash == gone["text_hash"]), "left").select("row", "gone")

    text = F.coalesce("row.text", F.lit(""))
    places = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.when(F.size(places) == 0, text).otherwise(F.array_join(without_places(lines_of(text), places), "\n"))
    found = F.struct(kept.alias("text"), F.size(lines_of(text)).cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped"))
    return joined.select("row.*", found.alias("_found")).withColumns({name: F.col(f"_found.{name}") for name in ("text", "n_lines", "n_dropped")}).drop("_found")


def without_places(items: Column, places: Column) -> Column:
    """The array `items` without the elements at the sorted, 0-based `places`, in time linear in both."""

    def stretches(x: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(x["places"]) - 2), lambda i: F.slice(x["items"], x["places"][i] + 2, x["places"][i + 1] - x["places"][i] - 1)))

    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(items)))
    # As an element of an array, both are worked out once and not for every stretch.
    return F.transform(F.array(F.struct(items.alias("items"), edges.alias("places"))), stretches)[0]
