"""Order ingest: decode deliveries, decide them and append the stored lines.

One call handles one batch of deliveries (a micro-batch of the stream, or
a whole table). Its output goes below `out`:

* `lines/batch_id=N/`    - lines appended by the batch (38 columns + event_id)
* `outcomes/batch_id=N/` - one outcome row per delivery of the batch
* `rejects/batch_id=N/`  - raw deliveries whose body is not a JSON object

Each folder is written whole for its batch id, so running a batch again
(after a failure, or a replayed micro-batch) replaces its own output and
never doubles lines; earlier batches are never rewritten.

Two indexes hold the ids of all stored lines (`line_ids/`) and of all decided deliveries
(`decided/`) in buckets. A batch looks up its own ids in their buckets,
so it never scans the line table or past outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bosun import schemas
from bosun.operators import ingest as ops
from bosun.session import checkpoint_root
from bosun.sinks.reports import partition_path, path_exists
from bosun.sinks.tables import KeyedTable
from bosun.sources import webhooks

LINE_SCHEMA = T.StructType(list(schemas.ORDER_LINES.fields) + [T.StructField("event_id", T.LongType())])
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("lines_stored", T.IntegerType()),
    ]
)


@dataclass
class IngestTables:
    """Output folders of an ingest run."""

    spark: SparkSession
    out: str
    buckets: int = 64

    def index(self, name: str, key: str, kind: T.DataType) -> KeyedTable:
        """Keys with the batch that stored them."""
        schema = T.StructType([T.StructField(key, kind), T.StructField("batch_id", T.LongType())])
        return KeyedTable(self.spark, f"{self.out.rstrip('/')}/{name}", schema, key, self.buckets)

    @property
    def line_ids(self) -> KeyedTable:
        return self.index("line_ids", "id", T.StringType())

    @property
    def decided(self) -> KeyedTable:
        return self.index("decided", "event_id", T.LongType())

    def _read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        path = f"{self.out.rstrip('/')}/{name}"
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return df if before is None else df.where(F.col("batch_id") < before)

    def appended(self, before: int | None = None) -> DataFrame:
        """Lines appended so far (by batches before `before`), in the line table's 38 columns."""
        return self._read("lines", LINE_SCHEMA, before).select(*schemas.ORDER_LINES.fieldNames())

    def outcomes(self, before: int | None = None) -> DataFrame:
        return self._read("outcomes", OUTCOME_SCHEMA, before)

    def written(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What one batch has written."""
        return self.spark.read.schema(schema).parquet(partition_path(f"{self.out.rstrip('/')}/{name}", batch_id=batch_id))

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(partition_path(f"{self.out.rstrip('/')}/{name}", batch_id=batch_id))


def append_order_lines(
    spark: SparkSession,
    raw: DataFrame,
    stored: DataFrame,
    out: str,
    batch_id: int = 0,
    buckets: int = 64,
) -> IngestTables:
    """Decide and store one batch of raw order deliveries.

    `stored` is the line table the batch appends to; its ids are indexed by the
    first batch and it isn't read again. Lines appended by earlier batches below
    `out` count as stored too. Deliveries already decided by an earlier batch
    (same event_id) are skipped.
    """
    checkpoint_root(spark)
    tables = IngestTables(spark, out, buckets)
    if not tables.line_ids.table.partitions():
        tables.line_ids.create(stored.select("id", F.lit(-1).cast("long").alias("batch_id")))
    earlier = F.col("batch_id") < batch_id  # a batch that runs again doesn't meet itself
    fresh = webhooks.unseen_deliveries(raw, tables.decided.rows_of(raw).where(earlier))
    decoded = webhooks.decode_order_webhooks(fresh).checkpoint()
    batch_ids = decoded.where("accepted").select(F.explode("order.lineItems.id").alias("id")).where("id IS NOT NULL")
    outcomes, lines = ops.insert_deliveries(decoded, tables.line_ids.rows_of(batch_ids).where(earlier), cut_lineage=lambda df: df.checkpoint())
    tables.write("lines", lines.select(*LINE_SCHEMA.fieldNames()), batch_id)
    tables.write("outcomes", outcomes.select(*OUTCOME_SCHEMA.fieldNames()), batch_id)
    rejects = fresh.join(decoded.where(~F.col("accepted")).select("event_id"), "event_id", "left_semi")
    tables.write("rejects", rejects, batch_id)
    for index, rows in ((tables.line_ids, tables.written("lines", LINE_SCHEMA, batch_id)), (tables.decided, tables.written("outcomes", OUTCOME_SCHEMA, batch_id))):
        new = rows.select(index.key, F.lit(batch_id).cast("long").alias("batch_id"))
        index.change(new, lambda held, new=new: held.where(earlier).union(new))
    return tables
